SELECT pin_code, partner_id, month_of_order, year_of_order, time_to_arrive_at_doorstep
FROM (${delivery_statistics})
