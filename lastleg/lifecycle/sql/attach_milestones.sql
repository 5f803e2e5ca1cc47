SELECT * EXCLUDE (event_count) FROM delivery_events LEFT JOIN (${order_milestones}) USING (order_id)
