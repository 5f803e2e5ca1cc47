SELECT * FROM delivery_events WHERE partner_id <> ''
