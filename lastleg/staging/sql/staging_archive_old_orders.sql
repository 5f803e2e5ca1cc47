SELECT if(last_at < TIMESTAMP '2024-01-01', 'archive', 'staging') AS store_name,
    date_trunc('month', event_time)::DATE AS month_start, count(*) AS event_count,
    count(*) FILTER (partner_id = '') AS blank_partner_events,
    count(DISTINCT order_id) AS order_count
FROM (
    SELECT *,
        if(order_id IS NULL, event_time, max(event_time) OVER (PARTITION BY order_id)) AS last_at
    FROM delivery_events
)
GROUP BY 1, 2
