WITH validated AS (
    SELECT 'delivery_statistics' AS report_name, pin_code, partner_id, NULL AS requestor_id,
        month_of_order, year_of_order, total_orders AS order_count,
        concat_ws(
            ',',
            if(pin_code IS NULL, 'null_pin', NULL),
            if(partner_id IS NULL, 'null_partner', NULL),
            if(month_of_order IS NULL, 'null_month', NULL),
            if(length(pin_code) > 10, 'long_pin', NULL),
            if(length(partner_id) > 50, 'long_partner', NULL)
        ) AS reject_reason
    FROM (${delivery_statistics})
    UNION ALL
    SELECT 'requestor_statistics', most_used_pin, most_frequent_partner_id, requestor_id,
        month_of_order, year_of_order, total_orders_placed,
        concat_ws(
            ',',
            if(requestor_id IS NULL, 'null_requestor', NULL),
            if(month_of_order IS NULL, 'null_month', NULL),
            if(length(requestor_id) > 50, 'long_requestor', NULL),
            if(length(most_used_pin) > 10, 'long_pin', NULL),
            if(length(most_frequent_partner_id) > 50, 'long_partner', NULL)
        )
    FROM (${requestor_statistics})
)
SELECT * FROM validated WHERE reject_reason <> ''
