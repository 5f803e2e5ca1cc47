SELECT pin_code, partner_id, month_of_order, year_of_order, time_to_accept
FROM (${delivery_statistics})
