SELECT district, window_start,
    count(*) FILTER (status = 'PendingAssignment') AS pending_events,
    count(*) FILTER (status = 'Accepted') AS accepted_events,
    count(*) FILTER (status = 'Dropped') AS dropped_events,
    count(*) FILTER (status = 'Delivered') AS delivered_events
FROM (
    SELECT *,
        time_bucket(INTERVAL 15 MINUTE, event_time)
            - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM event_arrivals LEFT JOIN pin_areas USING (pin_code)
    WHERE event_time IS NOT NULL
        AND status IN ('PendingAssignment', 'Accepted', 'Dropped', 'Delivered')
)
GROUP BY 1, 2
