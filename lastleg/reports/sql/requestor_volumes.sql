WITH log AS (FROM delivery_events)
SELECT * EXCLUDE (cancellation_rate, failure_rate) FROM (${volumes_of_log})
