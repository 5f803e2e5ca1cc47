WITH arrivals AS (
    SELECT order_id, requestor_id, partner_id, min(event_time) AS arrived_at
    FROM (${dated_events})
    WHERE status = 'ArrivedatPickup' AND partner_id <> ''
    GROUP BY 1, 2, 3
), visits AS (
    SELECT requestor_id, arrived_at, bool_or(status = 'DelayedatPickup') AS delayed,
        date_sub(
            'minute', arrived_at,
            min(event_time) FILTER (status = 'PickedUp' AND event_time >= arrived_at)
        ) AS wait
    FROM arrivals JOIN (${dated_events}) USING (order_id, requestor_id, partner_id)
    GROUP BY order_id, requestor_id, partner_id, arrived_at
)
SELECT requestor_id, date_trunc('month', arrived_at)::DATE AS month_start, count(*) AS visit_count,
    count(wait) AS collected_visits, count(*) FILTER (delayed) AS delayed_visits,
    avg(wait) AS mean_wait_minutes, max(wait) AS max_wait_minutes
FROM visits
GROUP BY 1, 2
