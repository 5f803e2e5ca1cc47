SELECT nullif(fields[1], '\N') AS order_id, nullif(fields[2], '\N') AS requestor_id,
    nullif(fields[3], '\N') AS pin_code, nullif(fields[4], '\N') AS partner_id,
    nullif(fields[5], '\N') AS status, event_time
FROM (${classified_lines})
WHERE line_class = 'loaded'
