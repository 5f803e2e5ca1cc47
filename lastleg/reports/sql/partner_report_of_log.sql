-- The partner report over the events in `log`.
SELECT pin_code, partner_id,
    month(event_time)::INT AS month_of_order, year(event_time)::INT AS year_of_order,
    ${count_columns}, ${mean_columns}
FROM log
LEFT JOIN (SELECT order_id, ${milestone_columns} FROM log GROUP BY order_id) USING (order_id)
GROUP BY 1, 2, 3, 4
