-- Every export line with its class and, where it has six, its fields.
WITH split AS (
    SELECT file_name, line_text, regexp_replace(line_text, '\r$', '') AS text,
        regexp_full_match(text, '("([^"]|"")*"|[^,"]*)(,("([^"]|"")*"|[^,"]*)){5}') AS well_formed,
        list_transform(
            regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM event_file_lines
), timed AS (
    SELECT *, if(
        regexp_full_match(fields[6], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            AND NOT starts_with(fields[6], '0000'),
        try_cast(fields[6] AS TIMESTAMP), NULL
    ) AS event_time
    FROM split
)
SELECT file_name, line_text, fields, event_time,
    CASE
        WHEN text IN ('', 'OrderID,OrderRequestorID,PINCode,PartnerID,Status,Timestamp')
            THEN 'skipped'
        WHEN NOT well_formed THEN 'bad_shape'
        WHEN event_time IS NULL AND fields[6] <> '\N' THEN 'bad_time'
        ELSE 'loaded'
    END AS line_class
FROM timed
