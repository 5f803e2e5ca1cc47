WITH ranked AS (
    SELECT requestor_id, pin_code, count(*) AS order_count,
        (row_number() OVER busiest)::INT AS rank_no,
        sum(count(*)) OVER busiest AS so_far,
        sum(count(*)) OVER (PARTITION BY requestor_id) AS total
    FROM (${opened_orders})
    WHERE requestor_id IS NOT NULL AND pin_code IS NOT NULL
    GROUP BY 1, 2
    WINDOW busiest AS (PARTITION BY requestor_id ORDER BY count(*) DESC, pin_code)
)
SELECT requestor_id, pin_code, rank_no, order_count, so_far / total AS cumulative_share
FROM ranked
QUALIFY rank_no <= min(rank_no) FILTER (5 * so_far >= 4 * total) OVER (PARTITION BY requestor_id)
