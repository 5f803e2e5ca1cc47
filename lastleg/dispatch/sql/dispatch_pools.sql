WITH RECURSIVE links AS MATERIALIZED (
    FROM (${working_ties})
    QUALIFY deliveries >= 3 AND 10 * deliveries >= sum(deliveries) OVER (PARTITION BY requestor_id)
), reach AS (
    SELECT requestor_id AS origin, requestor_id FROM links
    UNION
    SELECT origin, neighbour.requestor_id
    FROM reach JOIN links USING (requestor_id) JOIN links AS neighbour USING (partner_id)
), pools AS (
    SELECT requestor_id, min(origin) AS pool_id FROM reach GROUP BY 1
), members AS (
    SELECT 'requestor' AS member_type, requestor_id AS member_id, pool_id FROM pools
    UNION
    SELECT 'partner', partner_id, pool_id FROM pools JOIN links USING (requestor_id)
)
SELECT *,
    count(*) FILTER (member_type = 'requestor') OVER (PARTITION BY pool_id) AS pool_requestors,
    count(*) FILTER (member_type = 'partner') OVER (PARTITION BY pool_id) AS pool_partners
FROM members
