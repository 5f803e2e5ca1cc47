WITH log AS (FROM delivery_events) ${published_requestor_report_of_log}
