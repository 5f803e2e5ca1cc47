WITH steps AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER (${lifecycle_order}) AS is_change
    FROM (${dated_events}) JOIN status_codes USING (status)
), paths AS (
    SELECT string_agg(status, '>' ORDER BY event_time, status_no, status) FILTER (is_change)
        AS status_path,
        date_sub('minute', min(event_time), max(event_time)) AS minutes
    FROM steps
    GROUP BY order_id
)
SELECT status_path, count(*) AS order_count, count(*) / sum(count(*)) OVER () AS share,
    avg(minutes) AS mean_minutes
FROM paths
GROUP BY 1
