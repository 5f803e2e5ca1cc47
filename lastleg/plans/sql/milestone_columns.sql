-- Aggregates over one order's events: its milestones and the spans between them.
min(event_time) FILTER (status = 'PendingAssignment') AS pending_at,
min(event_time) FILTER (status = 'Accepted') AS accepted_at,
min(event_time) FILTER (status = 'PickedUp') AS picked_up_at,
min(event_time) FILTER (status = 'ArrivedatDoorStep') AS doorstep_at,
min(event_time) FILTER (status = 'Delivered') AS delivered_at,
date_sub('minute', pending_at, accepted_at) AS accept_minutes,
date_sub('minute', accepted_at, picked_up_at) AS pickup_minutes,
date_sub('minute', picked_up_at, doorstep_at) AS doorstep_minutes,
date_sub('minute', pending_at, delivered_at) AS deliver_minutes
