WITH log AS (FROM delivery_events), broken AS (
    SELECT 'delivery_statistics' AS report_name, pin_code, partner_id, NULL AS requestor_id,
        month(event_time)::INT AS month_of_order, year(event_time)::INT AS year_of_order,
        unnest([
            if(pin_code IS NULL, 'null_pin', NULL),
            if(partner_id IS NULL, 'null_partner', NULL),
            if(event_time IS NULL, 'null_month', NULL),
            if(length(pin_code) > 10, 'long_pin', NULL),
            if(length(partner_id) > 50, 'long_partner', NULL)
        ]) AS broken_rule
    FROM log
    UNION ALL
    SELECT 'requestor_statistics', NULL, NULL, requestor_id, month_of_order, year_of_order,
        unnest([
            if(requestor_id IS NULL, 'null_requestor', NULL),
            if(month_of_order IS NULL, 'null_month', NULL),
            if(length(requestor_id) > 50, 'long_requestor', NULL)
        ])
    FROM (${log_dated_by_order})
)
SELECT *, count(*) AS event_count FROM broken WHERE broken_rule IS NOT NULL GROUP BY ALL
