WITH RECURSIVE steps AS (
    SELECT pin_code, status, lead(status) OVER history AS next_status
    FROM (${dated_events}) JOIN status_codes USING (status)
    WHERE pin_code IS NOT NULL
    WINDOW history AS (PARTITION BY order_id ORDER BY event_time, status_no, status, pin_code)
    QUALIFY count(*) FILTER (status IN ('Delivered', 'Returned', 'Cancelled')) OVER history = 0
), moves AS MATERIALIZED (
    SELECT pin_code, status, next_status, count(*) AS moves,
        count(*) / sum(count(*)) OVER (PARTITION BY pin_code, status) AS chance
    FROM steps
    GROUP BY 1, 2, 3
), walks AS (
    SELECT DISTINCT pin_code, status AS origin, status, 0 AS length, 1::DOUBLE AS odds FROM moves
    UNION ALL
    SELECT pin_code, origin, next_status, length + 1, sum(odds * chance)
    FROM walks JOIN moves USING (pin_code, status)
    WHERE length < 20
    GROUP BY 1, 2, 3, 4
)
SELECT *
FROM (SELECT pin_code, status, sum(moves)::BIGINT AS move_count FROM moves GROUP BY 1, 2)
JOIN (
    SELECT pin_code, origin AS status,
        sum(if(walks.status = 'Delivered', odds, 0)) AS p_delivered,
        sum(if(walks.status = 'Returned', odds, 0)) AS p_returned,
        sum(if(walks.status = 'Cancelled', odds, 0)) AS p_cancelled
    FROM walks
    GROUP BY 1, 2
) USING (pin_code, status)
