SELECT report_name, row_count, candidates - row_count AS rejected_count
FROM (
    SELECT 'delivery_statistics' AS report_name,
        (SELECT count(*) FROM (${delivery_statistics_refresh})) AS row_count,
        (SELECT count(*) FROM (${delivery_statistics})) AS candidates
    UNION ALL
    SELECT 'requestor_statistics',
        (SELECT count(*) FROM (${requestor_statistics_refresh})),
        (SELECT count(*) FROM (${requestor_statistics}))
)
