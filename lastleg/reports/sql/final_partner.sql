SELECT order_id,
    if(partner_id <> '' AND status IS DISTINCT FROM 'Dropped', partner_id, '') AS final_partner_id
FROM delivery_events
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY (partner_id <> '') IS TRUE DESC, (status = 'Delivered') IS TRUE DESC,
        event_time DESC NULLS LAST, (status = 'Dropped') IS TRUE DESC, partner_id DESC
) = 1
