WITH log AS (FROM delivery_events) ${top_pins_of_log}
