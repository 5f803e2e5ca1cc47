SELECT * EXCLUDE (month_start)
FROM (${opened_orders})
JOIN (
    SELECT order_id,
        coalesce(first(status ORDER BY event_time DESC, ending) FILTER (ending > 0), 'Open')
            AS outcome,
        count(*) AS event_count
    FROM (
        SELECT *, list_position(['Delivered', 'Returned', 'Cancelled'], status) AS ending
        FROM (${dated_events})
    )
    GROUP BY order_id
) USING (order_id)
