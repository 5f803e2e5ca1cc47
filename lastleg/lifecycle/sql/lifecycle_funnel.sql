WITH orders AS (${opened_orders}), accepted AS (
    SELECT order_id, min(event_time) AS reached_at
    FROM delivery_events JOIN orders USING (order_id)
    WHERE status = 'Accepted' AND event_time >= pending_at
    GROUP BY 1
), picked_up AS (
    SELECT order_id, min(event_time) AS reached_at
    FROM delivery_events JOIN accepted USING (order_id)
    WHERE status = 'PickedUp' AND event_time >= accepted.reached_at
    GROUP BY 1
), doorstep AS (
    SELECT order_id, min(event_time) AS reached_at
    FROM delivery_events JOIN picked_up USING (order_id)
    WHERE status = 'ArrivedatDoorStep' AND event_time >= picked_up.reached_at
    GROUP BY 1
), delivered AS (
    SELECT order_id, min(event_time) AS reached_at
    FROM delivery_events JOIN doorstep USING (order_id)
    WHERE status = 'Delivered' AND event_time >= doorstep.reached_at
    GROUP BY 1
)
SELECT pin_code, month_start, count(*) AS order_count, count(pending_at) AS reached_pending,
    count(accepted.reached_at) AS reached_accepted,
    count(picked_up.reached_at) AS reached_picked_up,
    count(doorstep.reached_at) AS reached_doorstep, count(delivered.reached_at) AS reached_delivered
FROM orders
LEFT JOIN accepted USING (order_id)
LEFT JOIN picked_up USING (order_id)
LEFT JOIN doorstep USING (order_id)
LEFT JOIN delivered USING (order_id)
GROUP BY 1, 2
