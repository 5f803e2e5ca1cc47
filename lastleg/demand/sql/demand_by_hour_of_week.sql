SELECT pin_code, isodow(placed_at)::INT AS weekday_no, hour(placed_at)::INT AS hour_no,
    count(*) AS order_count, count(*) / sum(count(*)) OVER (PARTITION BY pin_code) AS share,
    avg(accept_minutes) AS mean_accept_minutes
FROM (${opened_orders})
GROUP BY 1, 2, 3
