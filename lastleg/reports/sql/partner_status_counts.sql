SELECT pin_code, partner_id,
    month(event_time)::INT AS month_of_order, year(event_time)::INT AS year_of_order,
    ${count_columns}
FROM delivery_events
GROUP BY 1, 2, 3, 4
