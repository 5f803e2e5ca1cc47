-- Stripping case and accents agrees with the Unicode collation for Latin letters.
WITH spellings AS (
    SELECT column_name, spelling, strip_accents(lower(spelling)) AS blind, count(*) AS event_count
    FROM delivery_events
    UNPIVOT (spelling FOR column_name IN (order_id, requestor_id, pin_code, partner_id, status))
    GROUP BY 1, 2
)
SELECT column_name, spelling,
    coalesce(status, first(spelling) OVER alike) AS standard, event_count
FROM spellings LEFT JOIN status_codes ON column_name = 'status' AND lower(status) = blind
WINDOW alike AS (PARTITION BY column_name, blind ORDER BY event_count DESC, spelling)
QUALIFY spelling <> standard
