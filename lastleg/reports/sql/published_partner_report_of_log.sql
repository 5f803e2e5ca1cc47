-- The valid rows of the partner report over the events in `log`.
SELECT * FROM (
    ${partner_report_of_log}
    HAVING coalesce(greatest(
        abs(avg(accept_minutes)), abs(avg(pickup_minutes)),
        abs(avg(doorstep_minutes)), abs(avg(deliver_minutes))
    ), 0) < 99999999.99495
)
WHERE ${valid_partner_key}
