WITH moves AS (
    SELECT date_trunc('month', event_time)::DATE AS month_start, status AS from_status,
        lead(status) OVER history AS to_status,
        date_sub('minute', event_time, lead(event_time) OVER history) AS minutes
    FROM (${dated_events}) LEFT JOIN status_codes USING (status)
    WHERE status IS NOT NULL
    WINDOW history AS (${lifecycle_order})
)
SELECT month_start, from_status, to_status, count(*) AS move_count,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start, from_status) AS share,
    avg(minutes) AS mean_minutes, count(listed) > 0 AS allowed
FROM moves LEFT JOIN (SELECT *, true AS listed FROM status_moves) USING (from_status, to_status)
WHERE to_status IS NOT NULL
GROUP BY 1, 2, 3
