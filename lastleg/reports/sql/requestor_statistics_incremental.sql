WITH log AS (${all_events}) ${published_requestor_report_of_log}
