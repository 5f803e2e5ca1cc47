SELECT order_id, coalesce(pending_at, first_at) AS placed_at,
    month(placed_at)::INT AS month_of_order,
    year(placed_at)::INT AS year_of_order, pending_at IS NULL AS used_fallback
FROM (
    SELECT order_id, min(event_time) AS first_at, ${milestone_columns}
    FROM delivery_events
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
