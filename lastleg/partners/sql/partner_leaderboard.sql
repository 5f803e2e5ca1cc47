SELECT pin_code, month_start,
    (row_number() OVER (
        PARTITION BY pin_code, month_start ORDER BY avg(deliver_minutes), count(*) DESC, partner_id
    ))::INT AS rank_no,
    partner_id, count(*) AS order_count, avg(deliver_minutes) AS mean_minutes
FROM (${closed_orders})
WHERE deliver_minutes IS NOT NULL AND pin_code IS NOT NULL
GROUP BY pin_code, month_start, partner_id
HAVING count(*) >= 3
QUALIFY rank_no <= 3
