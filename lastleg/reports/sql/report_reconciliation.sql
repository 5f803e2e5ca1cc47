WITH staged AS (
    SELECT date_trunc('month', event_time)::DATE AS month_start, count(*) AS staged_events,
        count(*) FILTER (
            (length(pin_code) <= 10 AND length(partner_id) <= 50 AND event_time IS NOT NULL)
            IS NOT TRUE
        ) AS rejected_events,
        count(DISTINCT order_id) AS distinct_orders
    FROM delivery_events
    GROUP BY 1
), reported AS (
    SELECT make_date(year_of_order, month_of_order, 1) AS month_start,
        sum(list_sum([*COLUMNS('^total_')]) - total_orders)::BIGINT AS events,
        sum(total_orders)::BIGINT AS orders
    FROM (${delivery_statistics_refresh})
    GROUP BY 1
)
SELECT month_start, staged_events, rejected_events,
    staged_events - rejected_events - coalesce(events, 0) AS unknown_status_events,
    coalesce(events, 0) AS reported_events, distinct_orders, coalesce(orders, 0) AS reported_orders
FROM staged LEFT JOIN reported USING (month_start)
