WITH log AS (FROM delivery_events)
SELECT requestor_id, month_of_order, year_of_order, cancellation_rate FROM (${volumes_of_log})
