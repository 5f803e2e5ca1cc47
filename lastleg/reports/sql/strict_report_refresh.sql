WITH keys AS (
    SELECT pin_code, partner_id, date_trunc('month', event_time) AS month,
        bool_or(staged) AS staged,
        (length(pin_code) <= 10 AND length(partner_id) <= 50 AND month IS NOT NULL) IS TRUE AS valid
    FROM (
        SELECT pin_code, partner_id, event_time, true AS staged FROM delivery_events
        UNION ALL
        SELECT pin_code, partner_id, event_time, false FROM event_arrivals
    )
    GROUP BY 1, 2, 3
), counts AS (
    SELECT count(*) FILTER (valid AND staged) AS first_rows, count(*) AS all_rows,
        count(*) FILTER (valid) AS valid_rows
    FROM keys
)
SELECT 1 AS attempt_no, first_rows AS candidate_rows, 0::BIGINT AS violating_rows,
    true AS published, first_rows AS stored_rows
FROM counts
UNION ALL
SELECT 2, all_rows, all_rows - valid_rows, all_rows = valid_rows,
    if(all_rows = valid_rows, all_rows, first_rows)
FROM counts
UNION ALL
SELECT 3, valid_rows, 0, true, valid_rows FROM counts
