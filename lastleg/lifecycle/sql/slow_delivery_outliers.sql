WITH orders AS (FROM (${opened_orders}) WHERE deliver_minutes IS NOT NULL), quartiles AS (
    SELECT pin_code, list_sort(list(deliver_minutes))[(count(*) + 3) // 4] AS q1_minutes,
        list_sort(list(deliver_minutes))[(3 * count(*) + 3) // 4] AS q3_minutes
    FROM orders
    GROUP BY pin_code
    HAVING count(*) >= 20
)
SELECT order_id, pin_code, deliver_minutes, q1_minutes, q3_minutes
FROM orders JOIN quartiles USING (pin_code)
WHERE deliver_minutes > q3_minutes + 3 * (q3_minutes - q1_minutes)
