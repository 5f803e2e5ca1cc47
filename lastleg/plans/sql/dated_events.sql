-- The events that have both an order and a time.
SELECT * FROM delivery_events WHERE order_id IS NOT NULL AND event_time IS NOT NULL
