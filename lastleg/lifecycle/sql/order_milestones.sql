SELECT * EXCLUDE (accept_minutes, pickup_minutes, doorstep_minutes, deliver_minutes)
FROM (
    SELECT order_id, ${milestone_columns}, count(*) AS event_count
    FROM delivery_events
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
