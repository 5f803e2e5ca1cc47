WITH log AS (FROM delivery_events) ${requestor_report_of_log}
