SELECT *, row_number() OVER (
    PARTITION BY requestor_id, month_of_order, year_of_order, kind
    ORDER BY event_count DESC, value NULLS LAST
) AS rank_no
FROM (${value_frequency})
