WITH activity AS (
    SELECT DISTINCT district, partner_id, event_time::DATE AS day
    FROM delivery_events JOIN pin_areas USING (pin_code)
    WHERE event_time IS NOT NULL AND partner_id <> ''
)
SELECT district, activity_day,
    count(DISTINCT partner_id) FILTER (day = activity_day) AS partners_1d,
    count(DISTINCT partner_id) FILTER (day > activity_day - 7) AS partners_7d,
    count(DISTINCT partner_id) AS partners_28d
FROM (SELECT DISTINCT district, day AS activity_day FROM activity) JOIN activity USING (district)
WHERE day BETWEEN activity_day - 27 AND activity_day
GROUP BY 1, 2
