WITH orders AS (
    SELECT order_id, count(*) AS event_count, min(event_time) AS first_at,
        max(event_time) AS last_at,
        ${milestone_columns},
        count(DISTINCT requestor_id) > 1 AS many_requestors,
        count(DISTINCT pin_code) > 1 AS many_pins,
        count(DISTINCT partner_id) FILTER (status = 'Delivered' AND partner_id <> '') > 1
            AS many_deliverers,
        bool_or(status = 'Delivered') AND bool_or(status = 'Cancelled') AS delivered_and_cancelled,
        accepted_at < pending_at OR picked_up_at < accepted_at OR doorstep_at < picked_up_at
            OR delivered_at < pending_at AS negative_span
    FROM delivery_events
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT order_id, conflict_type, event_count, first_at, last_at
FROM orders UNPIVOT (applies FOR conflict_type IN (
    many_requestors, many_pins, many_deliverers, delivered_and_cancelled, negative_span
))
WHERE applies
