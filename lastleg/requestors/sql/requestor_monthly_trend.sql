WITH active AS (
    SELECT requestor_id, month_start, count(*) AS orders
    FROM (${opened_orders})
    WHERE requestor_id IS NOT NULL
    GROUP BY 1, 2
), months AS (
    SELECT requestor_id, unnest(generate_series(
        min(month_start), (SELECT max(month_start) FROM active), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM active
    GROUP BY 1
)
SELECT requestor_id, month_start, coalesce(orders, 0) AS order_count,
    order_count - lag(order_count) OVER in_time AS order_change,
    avg(order_count) OVER (in_time ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prior_mean,
    date_diff('month', max(month_start) FILTER (orders > 0) OVER in_time, month_start)::INT
        AS idle_months
FROM months LEFT JOIN active USING (requestor_id, month_start)
WINDOW in_time AS (PARTITION BY requestor_id ORDER BY month_start)
