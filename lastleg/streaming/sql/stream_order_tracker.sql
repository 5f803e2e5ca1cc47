SELECT order_id, last(status ORDER BY step_no) AS current_status,
    last(partner_id ORDER BY step_no) AS current_partner_id, max(event_time) AS updated_at,
    count(*) AS event_count,
    date_sub(
        'minute', min(event_time) FILTER (status = 'PendingAssignment'),
        min(event_time) FILTER (status = 'Delivered')
    ) AS deliver_minutes
FROM (
    SELECT *, row_number() OVER (${lifecycle_order}) AS step_no
    FROM event_arrivals LEFT JOIN status_codes USING (status)
    WHERE order_id IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY order_id
