WITH timed AS (
    SELECT *
    FROM delivery_events
    LEFT JOIN (
        SELECT order_id, ${milestone_columns} FROM delivery_events GROUP BY order_id
    ) USING (order_id)
    WHERE event_time IS NOT NULL
), levels AS (
    SELECT 'pin' AS level_name, * REPLACE (NULL AS partner_id) FROM timed
    UNION ALL SELECT 'partner', * REPLACE (NULL AS pin_code) FROM timed
    UNION ALL SELECT 'all', * REPLACE (NULL AS pin_code, NULL AS partner_id) FROM timed
)
SELECT level_name, pin_code, partner_id,
    month(event_time)::INT AS month_of_order, year(event_time)::INT AS year_of_order,
    ${count_columns}, ${mean_columns}
FROM levels
GROUP BY 1, 2, 3, 4, 5
