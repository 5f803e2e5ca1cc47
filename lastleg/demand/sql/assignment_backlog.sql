WITH starts AS (
    SELECT order_id, pin_code, event_time AS started_at
    FROM (${dated_events})
    WHERE status = 'PendingAssignment'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, pin_code NULLS LAST) = 1
), waits AS (
    SELECT order_id, district, started_at, min(event_time) AS ended_at
    FROM starts JOIN pin_areas USING (pin_code) JOIN delivery_events USING (order_id)
    WHERE status IN ('Accepted', 'Cancelled') AND event_time > started_at
    GROUP BY 1, 2, 3
), crowds AS (
    SELECT this.order_id, this.district, this.started_at, count(*) AS waiting
    FROM waits AS this
    JOIN waits AS other ON other.district = this.district
        AND other.started_at <= this.started_at AND other.ended_at > this.started_at
    GROUP BY 1, 2, 3
)
SELECT district, started_at::DATE AS wait_day, count(*) AS waits_started,
    max(waiting) AS peak_waiting
FROM crowds
GROUP BY 1, 2
