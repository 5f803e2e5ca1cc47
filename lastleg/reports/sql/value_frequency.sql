SELECT requestor_id, month(event_time)::INT AS month_of_order,
    year(event_time)::INT AS year_of_order, kind, value, count(*) AS event_count
FROM (
    SELECT *, 'pin' AS kind, pin_code AS value FROM delivery_events
    UNION ALL
    SELECT *, 'partner', partner_id FROM delivery_events WHERE partner_id <> ''
)
GROUP BY ALL
