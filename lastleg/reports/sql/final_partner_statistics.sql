WITH remaining AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, pin_code) AS event_no
    FROM (${isolate_dropped})
    WHERE NOT isolated
), spans AS (
    SELECT order_id, 1 AS event_no, ${milestone_columns} FROM remaining GROUP BY order_id
)
SELECT pin_code, final_partner_id AS partner_id, month_of_order, year_of_order,
    ${count_columns}, ${mean_columns}
FROM remaining
JOIN (${order_month}) USING (order_id)
LEFT JOIN spans USING (order_id, event_no)
GROUP BY 1, 2, 3, 4
