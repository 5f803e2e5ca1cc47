-- The valid rows of the requestor report over the events in `log`.
SELECT * FROM (${requestor_report_of_log}) WHERE ${valid_requestor_row}
