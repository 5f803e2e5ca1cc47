WITH gaps AS (
    SELECT *, event_time > lag(event_time) OVER (
        PARTITION BY order_id, requestor_id, pin_code, partner_id, status ORDER BY event_time
    ) + INTERVAL 60 SECOND AS after_pause
    FROM (${dated_events})
), bursts AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY order_id, requestor_id, pin_code, partner_id, status ORDER BY event_time
    ) AS burst_no
    FROM gaps
)
SELECT order_id, requestor_id, pin_code, partner_id, status,
    min(event_time) AS event_time, max(event_time) AS last_sent_at, count(*) AS copies
FROM bursts
GROUP BY 1, 2, 3, 4, 5, burst_no
UNION ALL
SELECT *, event_time, 1 FROM delivery_events WHERE order_id IS NULL OR event_time IS NULL
