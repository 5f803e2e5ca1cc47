WITH cells AS (
    SELECT date_trunc('month', event_time)::DATE AS month_start, column_name, value,
        count(value) OVER (PARTITION BY month_start, column_name, value) AS frequency
    FROM delivery_events
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (order_id, requestor_id, pin_code, partner_id, status)
    )
)
SELECT month_start, column_name, count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count, count(*) FILTER (value = '') AS empty_count,
    count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_count,
    count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length,
    first(value ORDER BY frequency DESC, value) AS top_value, max(frequency) AS top_count
FROM cells
GROUP BY 1, 2
