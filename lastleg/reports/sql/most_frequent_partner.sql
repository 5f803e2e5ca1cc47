WITH log AS (FROM delivery_events) ${top_partners_of_log}
