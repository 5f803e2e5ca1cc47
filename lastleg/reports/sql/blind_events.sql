-- The staging log without case and accents, and the spellings that the reports may show.
-- Stripping case and accents agrees with the Unicode collation for Latin letters.
SELECT strip_accents(lower(order_id)) AS order_id, strip_accents(lower(pin_code)) AS pin_code,
    strip_accents(lower(requestor_id)) AS requestor_id,
    strip_accents(lower(partner_id)) AS partner_id, codes.status, event_time,
    sent.requestor_id AS requestor_spelling, sent.pin_code AS pin_spelling,
    sent.partner_id AS partner_spelling
FROM delivery_events AS sent
LEFT JOIN status_codes AS codes ON lower(codes.status) = strip_accents(lower(sent.status))
