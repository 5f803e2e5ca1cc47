-- The orders in `log` that have a span whose end lies before its start.
SELECT order_id FROM (SELECT order_id, ${milestone_columns} FROM log GROUP BY order_id)
WHERE accepted_at < pending_at OR picked_up_at < accepted_at OR doorstep_at < picked_up_at
    OR delivered_at < pending_at
