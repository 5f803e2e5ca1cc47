WITH donors AS (
    SELECT DISTINCT order_id, event_time, name, value
    FROM delivery_events UNPIVOT (value FOR name IN (requestor_id, pin_code, partner_id))
    WHERE order_id <> '' AND event_time IS NOT NULL
        AND length(value) BETWEEN 1 AND if(name = 'pin_code', 10, 50)
), nearest AS (
    SELECT order_id, own.event_time, name, value
    FROM (SELECT DISTINCT order_id, event_time FROM (${dated_events})) AS own
    JOIN donors USING (order_id)
    QUALIFY row_number() OVER (
        PARTITION BY order_id, own.event_time, name
        ORDER BY abs(epoch_us(donors.event_time) - epoch_us(own.event_time)),
            donors.event_time, value
    ) = 1
), gifts AS (
    SELECT order_id, event_time, map(list(name), list(value)) AS gift FROM nearest GROUP BY 1, 2
), mended AS (
    SELECT order_id,
        if(length(e.requestor_id) <= 50, e.requestor_id,
            coalesce(gift['requestor_id'], e.requestor_id)) AS requestor_id,
        if(length(e.pin_code) <= 10, e.pin_code, coalesce(gift['pin_code'], e.pin_code)) AS pin_code,
        CASE WHEN length(e.partner_id) <= 50 THEN e.partner_id
            WHEN status = 'PendingAssignment' THEN ''
            ELSE coalesce(gift['partner_id'], e.partner_id) END AS partner_id,
        status, event_time, [e.requestor_id, e.pin_code, e.partner_id] AS sent
    FROM delivery_events AS e LEFT JOIN gifts USING (order_id, event_time)
)
SELECT * EXCLUDE (sent), CASE
    WHEN event_time IS NULL OR (
        length(requestor_id) <= 50 AND length(pin_code) <= 10 AND length(partner_id) <= 50
    ) IS NOT TRUE THEN 'unusable'
    WHEN sent IS DISTINCT FROM [requestor_id, pin_code, partner_id] THEN 'repaired'
    ELSE 'sound' END AS repair_state
FROM mended
