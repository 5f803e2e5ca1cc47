SELECT order_id, requestor_id, pin_code, partner_id, status, event_time FROM delivery_events
