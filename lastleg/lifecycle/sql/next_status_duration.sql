SELECT order_id, (row_number() OVER history)::INT AS step_no, status, partner_id, event_time,
    lead(status) OVER history AS next_status,
    date_sub('minute', event_time, lead(event_time) OVER history) AS minutes_to_next
FROM delivery_events LEFT JOIN status_codes USING (status)
WHERE order_id IS NOT NULL
WINDOW history AS (${lifecycle_order})
