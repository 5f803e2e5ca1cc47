WITH log AS (FROM delivery_events) ${partner_report_of_log}
