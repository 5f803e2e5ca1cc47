WITH log AS (${all_events}), sizes(report_name, previous, candidate_rows, valid) AS (
    SELECT 'delivery_statistics',
        (SELECT [count(*), sum(total_orders)] FROM (${delivery_statistics_refresh})),
        (SELECT count(*) FROM (${partner_report_of_log})),
        (SELECT [count(*), sum(total_orders)] FROM (${published_partner_report_of_log}))
    UNION ALL
    SELECT 'requestor_statistics',
        (SELECT [count(*), sum(total_orders_placed)] FROM (${requestor_statistics_refresh})),
        (SELECT count(*) FROM (${requestor_report_of_log})),
        (SELECT [count(*), sum(total_orders_placed)] FROM (${published_requestor_report_of_log}))
)
SELECT report_name, previous[1]::BIGINT AS previous_rows, candidate_rows,
    (candidate_rows - valid[1])::BIGINT AS violating_rows, violating_rows = 0 AS published,
    if(published, valid, previous)[1]::BIGINT AS stored_rows,
    coalesce(if(published, valid, previous)[2], 0)::BIGINT AS stored_orders
FROM sizes
