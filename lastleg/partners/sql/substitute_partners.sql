WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY partner_id) AS size FROM (${working_ties})
    QUALIFY size >= 5
)
SELECT a.partner_id AS partner_a, b.partner_id AS partner_b, count(*) AS shared_requestors,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM members AS a
JOIN members AS b ON a.requestor_id = b.requestor_id AND a.partner_id < b.partner_id
GROUP BY a.partner_id, b.partner_id, a.size, b.size
HAVING similarity >= 0.5
