WITH orders AS (
    SELECT *
    FROM (${final_partner})
    JOIN (SELECT order_id, ${milestone_columns} FROM delivery_events GROUP BY order_id)
        USING (order_id)
), touched AS (
    SELECT partner_id, count(DISTINCT order_id) AS touched_orders,
        avg(deliver_minutes) AS event_weighted_minutes
    FROM delivery_events JOIN orders USING (order_id)
    WHERE partner_id <> ''
    GROUP BY 1
), held AS (
    SELECT final_partner_id AS partner_id, count(*) AS orders, avg(deliver_minutes) AS final_minutes
    FROM orders
    GROUP BY 1
)
SELECT partner_id, touched_orders, coalesce(orders, 0) AS final_orders,
    event_weighted_minutes, final_minutes
FROM touched LEFT JOIN held USING (partner_id)
