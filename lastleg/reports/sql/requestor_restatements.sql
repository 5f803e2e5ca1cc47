WITH earlier AS (WITH log AS (FROM delivery_events) ${volumes_of_log}),
later AS (WITH log AS (${all_events}) ${volumes_of_log})
SELECT requestor_id, month_of_order, year_of_order,
    CASE
        WHEN earlier.total_orders_placed IS NULL THEN 'inserted'
        WHEN later.total_orders_placed IS NULL THEN 'deleted'
        ELSE 'updated'
    END AS change_type,
    earlier.total_orders_placed AS old_placed, later.total_orders_placed AS new_placed,
    earlier.total_cancelled AS old_cancelled, later.total_cancelled AS new_cancelled,
    earlier.total_delivery_failed AS old_failed, later.total_delivery_failed AS new_failed
FROM earlier FULL JOIN later USING (requestor_id, month_of_order, year_of_order)
WHERE requestor_id IS NOT NULL AND month_of_order IS NOT NULL
    AND [old_placed, old_cancelled, old_failed]
        IS DISTINCT FROM [new_placed, new_cancelled, new_failed]
