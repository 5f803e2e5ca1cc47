WITH orders AS (
    SELECT *, month(placed_at)::INT AS month_of_order, year(placed_at)::INT AS year_of_order
    FROM (${opened_orders}) JOIN (${final_partner}) USING (order_id)
), log AS (
    SELECT requestor_id, pin_code, final_partner_id AS partner_id, placed_at AS event_time
    FROM orders
), volumes AS (
    SELECT orders.requestor_id, month_of_order, year_of_order, ${volume_columns}
    FROM orders JOIN delivery_events USING (order_id)
    GROUP BY 1, 2, 3
)
SELECT volumes.*, avg_time_to_deliver, most_used_pin, most_frequent_partner_id
FROM volumes
JOIN (${requestor_avg_time_to_deliver}) USING (requestor_id, month_of_order, year_of_order)
LEFT JOIN (${top_pins_of_log}) USING (requestor_id, month_of_order, year_of_order)
LEFT JOIN (${top_partners_of_log}) USING (requestor_id, month_of_order, year_of_order)
WHERE ${valid_requestor_row} AND (avg_time_to_deliver IS NOT NULL OR timed_orders = 0)
