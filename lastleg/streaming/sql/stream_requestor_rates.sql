WITH log AS (FROM delivery_events) ${volumes_of_log}
