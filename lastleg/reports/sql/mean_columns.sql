-- Aggregates over events that carry their order's spans: the partner report's mean durations.
list_transform([list(accept_minutes)], ${rounded_mean})[1] AS time_to_accept,
list_transform([list(pickup_minutes)], ${rounded_mean})[1] AS time_to_pickup,
list_transform([list(doorstep_minutes)], ${rounded_mean})[1] AS time_to_arrive_at_doorstep,
list_transform([list(deliver_minutes)], ${rounded_mean})[1] AS time_to_deliver
