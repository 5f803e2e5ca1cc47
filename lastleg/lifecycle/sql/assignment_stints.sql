WITH steps AS (
    SELECT *, row_number() OVER history AS step_no,
        partner_id IS DISTINCT FROM lag(partner_id) OVER history AS takes_over
    FROM (${dated_events}) LEFT JOIN status_codes USING (status)
    WHERE partner_id <> ''
    WINDOW history AS (${lifecycle_order})
), numbered AS (
    SELECT *, count(*) FILTER (takes_over) OVER (PARTITION BY order_id ORDER BY step_no) AS stint
    FROM steps
)
SELECT order_id, stint::INT AS stint_no, partner_id, min(event_time) AS started_at,
    max(event_time) AS ended_at, last(status ORDER BY step_no) AS last_status,
    count(*) AS event_count,
    lead(partner_id) OVER (PARTITION BY order_id ORDER BY stint) AS next_partner_id
FROM numbered
GROUP BY order_id, stint, partner_id
