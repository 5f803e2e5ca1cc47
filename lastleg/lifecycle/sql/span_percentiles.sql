WITH spans AS (
    SELECT pin_code, month_start, span_name, count(*) AS order_count,
        list_sort(list(minutes)) AS ascending
    FROM (${opened_orders}) UNPIVOT (minutes FOR span_name IN (
        accept_minutes AS accept, pickup_minutes AS pickup,
        doorstep_minutes AS doorstep, deliver_minutes AS deliver
    ))
    GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (ascending),
    ascending[(order_count * 50 + 99) // 100] AS p50_minutes,
    ascending[(order_count * 90 + 99) // 100] AS p90_minutes,
    ascending[(order_count * 99 + 99) // 100] AS p99_minutes
FROM spans
