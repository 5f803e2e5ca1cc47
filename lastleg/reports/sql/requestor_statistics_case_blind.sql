WITH log AS (${blind_events}), usage AS (
    SELECT requestor_id, month(event_time) AS month_no, year(event_time) AS year_no, 'pin' AS kind,
        min(pin_spelling) AS shown, count(*) AS events
    FROM log GROUP BY 1, 2, 3, pin_code
    UNION ALL
    SELECT requestor_id, month(event_time), year(event_time), 'partner',
        min(partner_spelling), count(*)
    FROM log WHERE partner_id <> '' GROUP BY 1, 2, 3, partner_id
), favourites AS (
    SELECT requestor_id, month_no, year_no,
        first(shown ORDER BY events DESC, shown NULLS LAST) FILTER (kind = 'pin') AS most_used_pin,
        first(shown ORDER BY events DESC, shown) FILTER (kind = 'partner') AS most_frequent_partner_id
    FROM usage GROUP BY 1, 2, 3
)
SELECT volumes.*, 0::DECIMAL(10, 2) AS avg_time_to_deliver, most_used_pin, most_frequent_partner_id
FROM (${requestor_volumes_case_blind}) AS volumes
LEFT JOIN favourites ON favourites.requestor_id = strip_accents(lower(volumes.requestor_id))
    AND month_no = month_of_order AND year_no = year_of_order
