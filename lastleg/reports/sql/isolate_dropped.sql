SELECT *,
    (status = 'Dropped' OR partner_id NOT IN ('', final_partner_id)) IS TRUE AS isolated
FROM delivery_events JOIN (${final_partner}) USING (order_id)
