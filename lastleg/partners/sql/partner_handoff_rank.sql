WITH RECURSIVE roles AS (
    SELECT DISTINCT order_id, partner_id, status FROM delivery_events WHERE partner_id <> ''
), edges AS MATERIALIZED (
    SELECT a.partner_id AS source, b.partner_id AS target, count(*) AS weight
    FROM roles AS a JOIN roles AS b ON a.order_id = b.order_id AND a.partner_id <> b.partner_id
    WHERE a.status = 'Dropped' AND b.status = 'Delivered'
    GROUP BY 1, 2
), partners AS MATERIALIZED (
    SELECT partner_id, sum(handed)::BIGINT AS handed_over, sum(taken)::BIGINT AS taken_over,
        count(*) OVER () AS n
    FROM (
        SELECT source AS partner_id, weight AS handed, 0 AS taken FROM edges
        UNION ALL SELECT target, 0, weight FROM edges
    )
    GROUP BY 1
), ranks AS (
    SELECT 0 AS iteration, *, 1 / n AS score FROM partners
    UNION ALL
    SELECT iteration + 1, partner_id, handed_over, taken_over, n,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(handed_over = 0, score, 0)) OVER () / n)
    FROM ranks
    LEFT JOIN (
        SELECT target AS partner_id, sum(score * weight / handed_over) AS received
        FROM ranks JOIN edges ON source = partner_id
        GROUP BY 1
    ) USING (partner_id)
    WHERE iteration < 20
)
SELECT partner_id, handed_over, taken_over, score FROM ranks WHERE iteration = 20
