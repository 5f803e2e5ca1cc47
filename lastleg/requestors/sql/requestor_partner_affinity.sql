SELECT requestor_id,
    (row_number() OVER (PARTITION BY requestor_id ORDER BY deliveries DESC, partner_id))::INT
        AS rank_no,
    partner_id, deliveries, deliveries / sum(deliveries) OVER (PARTITION BY requestor_id) AS share,
    share / (sum(deliveries) OVER (PARTITION BY partner_id) / sum(deliveries) OVER ()) AS lift
FROM (${working_ties})
QUALIFY rank_no <= 3
