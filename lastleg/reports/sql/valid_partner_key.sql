-- Whether a row of the partner report has a key that can be published.
(length(pin_code) <= 10 AND length(partner_id) <= 50 AND month_of_order IS NOT NULL) IS TRUE
