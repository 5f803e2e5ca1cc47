-- The requestor report over the events in `log`.
SELECT volumes.*, 0::DECIMAL(10, 2) AS avg_time_to_deliver, most_used_pin, most_frequent_partner_id
FROM (${volumes_of_log}) AS volumes
LEFT JOIN (${top_pins_of_log}) USING (requestor_id, month_of_order, year_of_order)
LEFT JOIN (${top_partners_of_log}) USING (requestor_id, month_of_order, year_of_order)
