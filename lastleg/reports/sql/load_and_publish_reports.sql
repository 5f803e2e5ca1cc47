WITH loaded AS (
    SELECT * FROM delivery_events UNION ALL SELECT * FROM (${staging_load_csv})
), log AS (
    SELECT * FROM loaded
    UNION ALL (
        SELECT order_id, requestor_id, pin_code, partner_id, status, event_time FROM event_arrivals
        EXCEPT SELECT * FROM loaded
    )
), stores AS (
    SELECT date_trunc('month', event_time)::DATE AS month_start,
        count(*) FILTER (is_old IS NOT TRUE) AS staged_events,
        count(*) FILTER (is_old) AS archived_events
    FROM (
        SELECT event_time,
            if(order_id IS NULL, event_time, max(event_time) OVER (PARTITION BY order_id))
                < TIMESTAMP '2024-01-01' AS is_old
        FROM log
    )
    GROUP BY 1
), partners AS (
    SELECT make_date(year_of_order, month_of_order, 1) AS month_start, count(*) AS n,
        sum(total_orders) AS orders, sum(time_to_deliver) AS minutes
    FROM (${published_partner_report_of_log}) GROUP BY 1
), requestors AS (
    SELECT make_date(year_of_order, month_of_order, 1) AS month_start, count(*) AS n,
        sum(total_orders_placed) AS orders, sum(total_cancelled) AS cancelled
    FROM (${published_requestor_report_of_log}) GROUP BY 1
)
SELECT stores.*, coalesce(partners.n, 0) AS partner_rows,
    coalesce(partners.orders, 0)::BIGINT AS partner_orders,
    coalesce(partners.minutes, 0)::DECIMAL(20, 2) AS deliver_minutes_sum,
    coalesce(requestors.n, 0) AS requestor_rows,
    coalesce(requestors.orders, 0)::BIGINT AS orders_placed,
    coalesce(requestors.cancelled, 0)::BIGINT AS orders_cancelled
FROM stores LEFT JOIN partners USING (month_start) LEFT JOIN requestors USING (month_start)
