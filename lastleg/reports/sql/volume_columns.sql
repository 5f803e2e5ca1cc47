-- Aggregates over events: the requestor report's volumes and rates.
count(DISTINCT order_id) AS total_orders_placed,
count(DISTINCT order_id) FILTER (status = 'Cancelled') AS total_cancelled,
count(DISTINCT order_id) FILTER (status = 'DeliveryFailed') AS total_delivery_failed,
((20000 * total_cancelled + total_orders_placed)
    // (2 * nullif(total_orders_placed, 0)) * 0.01)::DECIMAL(5, 2) AS cancellation_rate,
((20000 * total_delivery_failed + total_orders_placed)
    // (2 * nullif(total_orders_placed, 0)) * 0.01)::DECIMAL(5, 2) AS failure_rate
