SELECT order_id, event_time AS pending_at, min(pin_code) AS pin_code,
    event_time + INTERVAL 10 MINUTE AS deadline_at
FROM event_arrivals AS offer
WHERE status = 'PendingAssignment' AND order_id IS NOT NULL AND event_time IS NOT NULL
    AND NOT EXISTS (
        FROM event_arrivals AS answer
        WHERE answer.order_id = offer.order_id AND answer.status IN ('Accepted', 'Cancelled')
            AND answer.event_time BETWEEN offer.event_time AND offer.event_time + INTERVAL 10 MINUTE
    )
GROUP BY order_id, event_time
