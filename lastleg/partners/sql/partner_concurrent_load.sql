WITH holds AS (
    SELECT partner_id, order_id, min(event_time) AS held_from, max(event_time) AS held_until
    FROM (${dated_events})
    WHERE partner_id <> ''
    GROUP BY 1, 2
)
SELECT this.*, count(*) - 1 AS overlapping_orders,
    count(*) FILTER (other.held_from <= this.held_from) - 1 AS held_at_start
FROM holds AS this
JOIN holds AS other ON other.partner_id = this.partner_id
    AND other.held_from <= this.held_until AND other.held_until >= this.held_from
GROUP BY ALL
