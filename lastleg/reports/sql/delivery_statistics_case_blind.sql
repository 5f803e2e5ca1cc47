WITH log AS (${blind_events})
SELECT min(pin_spelling) AS pin_code, min(partner_spelling) AS partner_id,
    month(event_time)::INT AS month_of_order, year(event_time)::INT AS year_of_order,
    ${count_columns}, ${mean_columns}
FROM log
LEFT JOIN (SELECT order_id, ${milestone_columns} FROM log GROUP BY order_id) USING (order_id)
GROUP BY log.pin_code, log.partner_id, 3, 4
