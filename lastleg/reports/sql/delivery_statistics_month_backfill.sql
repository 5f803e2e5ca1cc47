SELECT * FROM (${delivery_statistics_refresh})
WHERE NOT (year_of_order = 2024 AND month_of_order = 5)
UNION ALL
SELECT * FROM (${delivery_statistics_incremental}) WHERE year_of_order = 2024 AND month_of_order = 5
