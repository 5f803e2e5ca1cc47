WITH RECURSIVE rides AS MATERIALIZED (
    SELECT partner_id, pin_code, doorstep_minutes AS ride
    FROM (${closed_orders})
    WHERE pin_code IS NOT NULL AND doorstep_minutes >= 1
), factors AS (
    SELECT DISTINCT 0 AS iteration, partner_id, 1::DOUBLE AS factor FROM rides
    UNION ALL
    SELECT iteration + 1, partner_id, geomean(ride / base)
    FROM rides
    JOIN (
        SELECT iteration, pin_code, geomean(ride / factor) AS base
        FROM rides JOIN factors USING (partner_id)
        WHERE iteration < 10
        GROUP BY 1, 2
    ) USING (pin_code)
    GROUP BY 1, 2
)
SELECT partner_id, count(*) AS order_count, avg(ride) AS mean_ride_minutes, factor AS pace_factor
FROM rides JOIN factors USING (partner_id)
WHERE iteration = 10
GROUP BY partner_id, factor
