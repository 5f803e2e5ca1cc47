SELECT partner_id, month_start, whole AS rated_orders, part AS breached_orders,
    ${percentage} AS breach_rate, excess_minutes
FROM (
    SELECT partner_id, month_start, count(*) AS whole,
        count(*) FILTER (deliver_minutes > sla_minutes) AS part,
        sum(greatest(deliver_minutes - sla_minutes, 0))::BIGINT AS excess_minutes
    FROM (${closed_orders}) JOIN pin_areas USING (pin_code)
    WHERE deliver_minutes IS NOT NULL AND sla_minutes IS NOT NULL
    GROUP BY 1, 2
)
