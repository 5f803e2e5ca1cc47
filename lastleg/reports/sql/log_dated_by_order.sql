-- The events in `log`, each with the month in which the requestor report counts it.
SELECT *, month(dated_at)::INT AS month_of_order, year(dated_at)::INT AS year_of_order
FROM (
    SELECT *, coalesce(
        min(event_time) FILTER (status = 'PendingAssignment')
            OVER (PARTITION BY requestor_id, order_id),
        event_time
    ) AS dated_at
    FROM log
)
