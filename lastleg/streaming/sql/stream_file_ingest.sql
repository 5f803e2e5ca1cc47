SELECT file_name, count(*) AS line_count,
    count(*) FILTER (line_class = 'skipped') AS skipped_lines,
    count(*) FILTER (line_class = 'bad_shape') AS bad_shape_lines,
    count(*) FILTER (line_class = 'bad_time') AS bad_time_lines,
    count(*) FILTER (line_class = 'loaded') AS loaded_lines,
    count(*) FILTER (line_class = 'loaded' AND fields[4] = '') AS blank_partner_lines
FROM (${classified_lines})
GROUP BY file_name
