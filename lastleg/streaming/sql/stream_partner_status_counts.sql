${partner_status_counts}
