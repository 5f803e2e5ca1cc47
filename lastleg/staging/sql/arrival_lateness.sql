SELECT received_at::DATE AS received_day, count(*) AS arrival_count,
    count(*) FILTER (event_time IS NULL) AS undated,
    count(*) FILTER (received_at < event_time) AS early,
    count(*) FILTER (received_at > event_time + INTERVAL 1 MINUTE) AS over_minute,
    count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS over_hour,
    count(*) FILTER (received_at > event_time + INTERVAL 24 HOUR) AS over_day,
    count(*) FILTER (event_time < date_trunc('month', received_at)) AS earlier_month,
    max(date_sub('second', event_time, received_at)) AS max_delay_seconds
FROM event_arrivals
GROUP BY 1
