-- The distinct orders that each partner delivered for each requestor.
SELECT requestor_id, partner_id, count(DISTINCT order_id) AS deliveries
FROM delivery_events
WHERE status = 'Delivered' AND order_id IS NOT NULL AND requestor_id IS NOT NULL
    AND partner_id <> ''
GROUP BY ALL
