-- Requestor volumes and rates over the events in `log`.
SELECT requestor_id, month_of_order, year_of_order, ${volume_columns}
FROM (${log_dated_by_order})
GROUP BY 1, 2, 3
