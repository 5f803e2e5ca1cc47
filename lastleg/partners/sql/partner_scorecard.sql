WITH months AS (
    SELECT partner_id, date_trunc('month', event_time)::DATE AS month_start,
        count(DISTINCT event_time::DATE)::INT AS active_days,
        count(DISTINCT pin_code) AS pins_served, count(DISTINCT order_id) AS handled_orders,
        count(DISTINCT order_id) FILTER (status = 'Delivered') AS delivered_orders,
        count(DISTINCT order_id) FILTER (status = 'Dropped') AS dropped_orders,
        count(DISTINCT order_id) FILTER (status = 'DeliveryFailed') AS failed_orders
    FROM (${dated_events})
    WHERE partner_id <> ''
    GROUP BY 1, 2
)
SELECT *,
    (SELECT ${percentage} FROM (SELECT delivered_orders AS part, handled_orders AS whole))
        AS completion_rate,
    (SELECT ${percentage} FROM (SELECT dropped_orders AS part, handled_orders AS whole))
        AS drop_rate
FROM months
