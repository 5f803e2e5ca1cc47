WITH log AS (FROM delivery_events) ${published_partner_report_of_log}
