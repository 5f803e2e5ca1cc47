SELECT * EXCLUDE (accept_minutes, pickup_minutes, doorstep_minutes, deliver_minutes)
FROM (
    SELECT order_id, ${milestone_columns}, count(*) AS event_count, max(batch_no) AS last_batch_no
    FROM (FROM delivery_events UNION ALL BY NAME FROM event_arrivals)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
