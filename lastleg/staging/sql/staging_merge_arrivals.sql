SELECT *, NULL::INT AS batch_no FROM delivery_events
UNION ALL
SELECT order_id, requestor_id, pin_code, partner_id, status, event_time, min(batch_no)
FROM event_arrivals AS arrived
WHERE NOT EXISTS (
    FROM delivery_events AS held
    WHERE held.order_id IS NOT DISTINCT FROM arrived.order_id
        AND held.requestor_id IS NOT DISTINCT FROM arrived.requestor_id
        AND held.pin_code IS NOT DISTINCT FROM arrived.pin_code
        AND held.partner_id IS NOT DISTINCT FROM arrived.partner_id
        AND held.status IS NOT DISTINCT FROM arrived.status
        AND held.event_time IS NOT DISTINCT FROM arrived.event_time
)
GROUP BY ALL
