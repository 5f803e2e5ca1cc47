SELECT requestor_id, month(placed_at)::INT AS month_of_order, year(placed_at)::INT AS year_of_order,
    count(*) AS order_count, count(deliver_minutes) AS timed_orders,
    list_transform([list(deliver_minutes)], ${rounded_mean})[1] AS avg_time_to_deliver
FROM (${opened_orders})
GROUP BY 1, 2, 3
