WITH cancellations AS (
    SELECT order_id, requestor_id, event_time AS cancelled_at
    FROM (${dated_events})
    WHERE status = 'Cancelled'
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY event_time, requestor_id NULLS LAST
    ) = 1
), orders AS (
    SELECT cancellations.requestor_id, date_sub('minute', min(event_time), cancelled_at) AS minutes,
        coalesce(
            last(status ORDER BY event_time, status_no, status)
                FILTER (event_time < cancelled_at AND status_no IS NOT NULL),
            'NoEarlierEvent'
        ) AS stage
    FROM cancellations JOIN delivery_events USING (order_id) LEFT JOIN status_codes USING (status)
    GROUP BY order_id, cancellations.requestor_id, cancelled_at
)
SELECT requestor_id, stage, part AS cancelled_orders, ${percentage} AS stage_rate, mean_minutes
FROM (
    SELECT requestor_id, stage, count(*) AS part, avg(minutes) AS mean_minutes,
        (sum(count(*)) OVER (PARTITION BY requestor_id))::BIGINT AS whole
    FROM orders
    GROUP BY 1, 2
)
