WITH log AS (${blind_events})
SELECT min(requestor_spelling) AS requestor_id, month_of_order, year_of_order, ${volume_columns}
FROM (${log_dated_by_order}) AS dated
GROUP BY dated.requestor_id, 2, 3
