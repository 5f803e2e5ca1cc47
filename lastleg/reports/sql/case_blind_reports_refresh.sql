SELECT report_name, month_of_order, year_of_order,
    count(*) FILTER (is_valid) AS row_count, count(*) FILTER (NOT is_valid) AS rejected_count,
    coalesce(sum(orders) FILTER (is_valid), 0)::BIGINT AS order_total,
    coalesce(sum(total_cancelled) FILTER (is_valid), 0)::BIGINT AS cancelled_total,
    coalesce(sum(mean) FILTER (is_valid), 0)::DECIMAL(20, 2) AS deliver_minutes_sum
FROM (
    SELECT 'delivery_statistics' AS report_name, month_of_order, year_of_order,
        ${valid_partner_key} AS is_valid, total_orders AS orders, total_cancelled,
        time_to_deliver AS mean
    FROM (${delivery_statistics_case_blind})
    UNION ALL
    SELECT 'requestor_statistics', month_of_order, year_of_order,
        ${valid_requestor_row}, total_orders_placed, total_cancelled, avg_time_to_deliver
    FROM (${requestor_statistics_case_blind})
)
GROUP BY 1, 2, 3
