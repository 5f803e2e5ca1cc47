WITH routes AS (
    SELECT requestor_id, pin_code, count(DISTINCT order_id) AS whole,
        count(DISTINCT order_id) FILTER (status = 'DeliveryFailed') AS part
    FROM delivery_events
    WHERE order_id IS NOT NULL AND requestor_id IS NOT NULL AND pin_code IS NOT NULL
    GROUP BY 1, 2
)
SELECT requestor_id, pin_code, whole AS order_count, part AS failed_orders,
    ${percentage} AS failure_rate, (part - whole * p) / sqrt(whole * p * (1 - p)) AS z_score
FROM (SELECT *, sum(part) OVER () / sum(whole) OVER () AS p FROM routes)
WHERE whole >= 5 AND p > 0 AND p < 1 AND z_score >= 2
