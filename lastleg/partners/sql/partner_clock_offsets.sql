WITH sent AS (
    SELECT order_id, requestor_id, pin_code, partner_id, status, event_time,
        floor((epoch_us(event_time) - epoch_us(min(received_at))) / 1e6)::BIGINT AS lead
    FROM device_events WHERE event_time IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6
), offsets AS (
    SELECT partner_id, list_sort(list(lead))[(count(*) + 1) // 2] AS offset_seconds
    FROM sent WHERE partner_id <> '' GROUP BY 1
), corrected AS (
    SELECT order_id, status,
        event_time - to_microseconds(1000000 * coalesce(offset_seconds, 0)) AS event_time
    FROM sent LEFT JOIN offsets USING (partner_id)
)
SELECT partner_id, count(*) AS event_count, offset_seconds, count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (was_negative) AS negative_before,
    count(DISTINCT order_id) FILTER (is_negative) AS negative_after
FROM (
    SELECT *, order_id IN (WITH log AS (FROM sent) ${negative_orders_of_log}) AS was_negative,
        order_id IN (WITH log AS (FROM corrected) ${negative_orders_of_log}) AS is_negative
    FROM sent
)
JOIN offsets USING (partner_id)
GROUP BY partner_id, offset_seconds
