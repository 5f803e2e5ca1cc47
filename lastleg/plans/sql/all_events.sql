-- The staging log with every arrival added.
SELECT * FROM delivery_events
UNION ALL
SELECT order_id, requestor_id, pin_code, partner_id, status, event_time FROM event_arrivals
