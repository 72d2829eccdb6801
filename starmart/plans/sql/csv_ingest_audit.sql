SELECT file_name,
       count(*) FILTER (is_data) AS data_lines,
       count(fields) AS loaded_rows,
       count(*) FILTER (is_data AND fields IS NULL) AS malformed_lines,
       min(line_no) FILTER (is_data AND fields IS NULL) AS first_malformed_line
FROM (${split_lines})
GROUP BY file_name
