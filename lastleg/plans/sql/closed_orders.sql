-- One row per order that a named partner delivered: its closing event, milestones and spans.
SELECT *, date_trunc('month', pending_at)::DATE AS month_start
FROM (
    SELECT order_id, partner_id, pin_code
    FROM (${dated_events})
    WHERE status = 'Delivered' AND partner_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY event_time DESC, partner_id DESC, pin_code DESC NULLS LAST
    ) = 1
)
JOIN (SELECT order_id, ${milestone_columns} FROM (${dated_events}) GROUP BY order_id)
    USING (order_id)
