WITH failures AS (
    SELECT order_id, requestor_id, partner_id, event_time AS failed_at,
        count(DISTINCT event_time) OVER (PARTITION BY order_id) AS failure_count
    FROM (${dated_events})
    WHERE status = 'DeliveryFailed'
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY event_time, requestor_id NULLS LAST, partner_id NULLS LAST
    ) = 1
), settlements AS (
    SELECT order_id, status, event_time AS resolved_at
    FROM delivery_events JOIN failures USING (order_id)
    WHERE status IN ('Delivered', 'Returned') AND event_time >= failed_at
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, status) = 1
)
SELECT failures.*, coalesce(status, 'Unresolved') AS resolution, resolved_at,
    date_sub('minute', failed_at, resolved_at) AS minutes_to_resolve
FROM failures LEFT JOIN settlements USING (order_id)
