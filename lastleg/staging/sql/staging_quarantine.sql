SELECT file_name, line_class AS reason, line_text
FROM (${classified_lines})
WHERE line_class IN ('bad_shape', 'bad_time')
