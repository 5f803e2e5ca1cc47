SELECT *, min(event_time) FILTER (status = 'PendingAssignment')
    OVER (PARTITION BY requestor_id, order_id) AS first_pending_at
FROM delivery_events
