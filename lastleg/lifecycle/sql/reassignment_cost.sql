SELECT month_start, dropping_partners, count(*) AS order_count,
    count(delivered_at) AS delivered_orders, count(*) FILTER (cancelled) AS cancelled_orders,
    avg(deliver_minutes) AS mean_minutes
FROM (${opened_orders})
JOIN (
    SELECT order_id, bool_or(status = 'Cancelled') AS cancelled,
        count(DISTINCT partner_id) FILTER (status = 'Dropped' AND partner_id <> '')
            AS dropping_partners
    FROM (${dated_events})
    GROUP BY order_id
) USING (order_id)
GROUP BY 1, 2
