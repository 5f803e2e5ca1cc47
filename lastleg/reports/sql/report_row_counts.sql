${refresh_all_reports}
