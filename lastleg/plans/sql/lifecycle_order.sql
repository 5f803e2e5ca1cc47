-- A window over one order's events in lifecycle order.
PARTITION BY order_id
ORDER BY event_time NULLS LAST, status_no NULLS LAST, status NULLS LAST, partner_id NULLS LAST
