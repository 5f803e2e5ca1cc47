WITH placings AS (
    SELECT order_id, pin_code FROM (${dated_events}) WHERE status = 'PendingAssignment'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, pin_code NULLS LAST) = 1
), pins AS (
    SELECT date_trunc('month', pending_at)::DATE AS month_start, pin_code, count(*) AS orders,
        avg(deliver_minutes) AS mean
    FROM placings
    JOIN (SELECT order_id, ${milestone_columns} FROM (${dated_events}) GROUP BY 1) USING (order_id)
    WHERE deliver_minutes IS NOT NULL
    GROUP BY 1, 2
), own AS (
    SELECT *, orders / sum(orders) OVER (PARTITION BY month_start) AS share FROM pins
), earlier AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM own
), paired AS (
    SELECT coalesce(own.month_start, earlier.month_start) AS month_start,
        coalesce(own.pin_code, earlier.pin_code) AS pin_code,
        coalesce(own.orders, 0) AS order_count, coalesce(earlier.orders, 0) AS prior_orders,
        coalesce(own.mean, earlier.mean) AS mean_minutes,
        coalesce(earlier.mean, own.mean) AS prior_mean_minutes,
        coalesce(own.share, 0) AS share, coalesce(earlier.share, 0) AS prior_share
    FROM own FULL JOIN earlier
        ON own.month_start = earlier.month_start AND own.pin_code IS NOT DISTINCT FROM earlier.pin_code
)
SELECT * EXCLUDE (share, prior_share),
    (mean_minutes - prior_mean_minutes) * (share + prior_share) / 2 AS speed_effect,
    (share - prior_share) * (mean_minutes + prior_mean_minutes) / 2 AS mix_effect
FROM paired
WHERE month_start IN (SELECT month_start FROM own INTERSECT SELECT month_start FROM earlier)
