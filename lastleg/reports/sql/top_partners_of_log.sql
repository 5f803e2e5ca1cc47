-- The assigned partner with the most events in `log` per requestor and month.
SELECT requestor_id, month(event_time)::INT AS month_of_order,
    year(event_time)::INT AS year_of_order, partner_id AS most_frequent_partner_id
FROM log
WHERE partner_id <> ''
GROUP BY 1, 2, 3, 4
QUALIFY row_number() OVER (
    PARTITION BY requestor_id, month(event_time)::INT, year(event_time)::INT
    ORDER BY count(*) DESC, partner_id
) = 1
