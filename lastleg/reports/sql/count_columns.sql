-- Aggregates over events: the partner report's order count and status counts.
count(DISTINCT order_id) AS total_orders,
count(*) FILTER (status = 'PendingAssignment') AS total_pending_assignment,
count(*) FILTER (status = 'Accepted') AS total_accepted,
count(*) FILTER (status = 'HeadingforPickup') AS total_heading_for_pickup,
count(*) FILTER (status = 'ArrivedatPickup') AS total_arrived_at_pickup,
count(*) FILTER (status = 'PickedUp') AS total_picked_up,
count(*) FILTER (status = 'OutforDelivery') AS total_out_for_delivery,
count(*) FILTER (status = 'ArrivedatDoorStep') AS total_arrived_at_doorstep,
count(*) FILTER (status = 'Delivered') AS total_delivered,
count(*) FILTER (status = 'Dropped') AS total_dropped,
count(*) FILTER (status = 'DelayedatPickup') AS total_delayed_at_pickup,
count(*) FILTER (status = 'DeliveryFailed') AS total_delivery_failed,
count(*) FILTER (status = 'ReturningtoStore') AS total_returning_to_store,
count(*) FILTER (status = 'Returned') AS total_returned,
count(*) FILTER (status = 'Cancelled') AS total_cancelled
