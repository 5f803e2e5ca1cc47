WITH gaps AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY partner_id ORDER BY event_time)
        + INTERVAL 60 MINUTE AS after_pause
    FROM delivery_events
    WHERE event_time IS NOT NULL AND partner_id <> ''
), sessions AS (
    SELECT *, count(*) FILTER (after_pause)
        OVER (PARTITION BY partner_id ORDER BY event_time) AS session_no
    FROM gaps
)
SELECT partner_id, min(event_time) AS started_at, max(event_time) AS ended_at,
    count(*) AS event_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (status = 'Delivered') AS delivered_orders
FROM sessions
GROUP BY partner_id, session_no
