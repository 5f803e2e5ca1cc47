SELECT * FROM delivery_events WHERE status = 'Delivered'
