WITH log AS (${all_events}) ${published_partner_report_of_log}
