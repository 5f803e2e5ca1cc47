-- One row per order: its opening event, milestones and spans.
SELECT *, date_trunc('month', placed_at)::DATE AS month_start
FROM (
    SELECT order_id, requestor_id, pin_code, event_time AS placed_at
    FROM (${dated_events})
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY status IS DISTINCT FROM 'PendingAssignment', event_time,
            requestor_id NULLS LAST, pin_code NULLS LAST
    ) = 1
)
JOIN (SELECT order_id, ${milestone_columns} FROM (${dated_events}) GROUP BY order_id)
    USING (order_id)
