-- Whether a row of the requestor report has a key and favourites that can be published.
(
    length(requestor_id) <= 50 AND month_of_order IS NOT NULL
    AND coalesce(length(most_used_pin), 0) <= 10
    AND coalesce(length(most_frequent_partner_id), 0) <= 50
) IS TRUE
