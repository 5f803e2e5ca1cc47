WITH RECURSIVE steps AS MATERIALIZED (
    SELECT order_id, status, event_time, row_number() OVER (${lifecycle_order}) AS step_no
    FROM (${dated_events}) LEFT JOIN status_codes USING (status)
), replay AS (
    SELECT DISTINCT order_id, 0::BIGINT AS step_no, NULL::VARCHAR AS result, NULL::VARCHAR AS state
    FROM steps
    UNION ALL
    SELECT order_id, step_no, result, if(result = 'accepted', status, state)
    FROM (
        SELECT steps.*, state, CASE
            WHEN to_status IS NOT NULL OR (state IS NULL AND status = 'PendingAssignment')
                THEN 'accepted'
            WHEN status = state THEN 'repeated'
            ELSE 'rejected'
        END AS result
        FROM replay
        JOIN steps ON steps.order_id = replay.order_id AND steps.step_no = replay.step_no + 1
        LEFT JOIN status_moves ON from_status = state AND to_status = status
    )
)
SELECT order_id, last(state ORDER BY step_no) AS end_state,
    count(*) FILTER (result = 'accepted') AS accepted_events,
    count(*) FILTER (result = 'repeated') AS repeated_events,
    count(*) FILTER (result = 'rejected') AS rejected_events,
    first(status ORDER BY step_no) FILTER (result = 'rejected') AS first_rejected_status,
    min(event_time) FILTER (result = 'rejected') AS first_rejected_at
FROM replay JOIN steps USING (order_id, step_no)
GROUP BY order_id
