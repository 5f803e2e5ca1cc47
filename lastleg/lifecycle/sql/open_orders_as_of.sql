SELECT order_id, last(status ORDER BY step_no) AS last_status,
    last(partner_id ORDER BY step_no) AS last_partner_id,
    min(event_time) AS first_event_at, max(event_time) AS last_event_at,
    date_sub('minute', max(event_time), TIMESTAMP '2024-06-01') AS idle_minutes
FROM (${next_status_duration})
WHERE event_time < TIMESTAMP '2024-06-01'
GROUP BY order_id
HAVING count(*) FILTER (status IN ('Delivered', 'Returned', 'Cancelled')) = 0
