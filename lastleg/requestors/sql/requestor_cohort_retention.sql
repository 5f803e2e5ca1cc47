WITH orders AS (
    SELECT requestor_id, month_start,
        min(month_start) OVER (PARTITION BY requestor_id) AS cohort_month
    FROM (${opened_orders})
    WHERE requestor_id IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
    part AS active_requestors, whole AS cohort_size, ${percentage} AS retention_rate
FROM (
    SELECT cohort_month, month_start, count(DISTINCT requestor_id) AS part FROM orders GROUP BY 1, 2
)
JOIN (
    SELECT cohort_month, count(DISTINCT requestor_id) AS whole FROM orders GROUP BY 1
) USING (cohort_month)
