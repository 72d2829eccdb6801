SELECT column_name,
       count(row_no) - count(raw_value) AS null_count,
       count(*) FILTER (trimmed = '') AS blank_count,
       count(*) FILTER (upper(trimmed) = 'N/A') AS sentinel_count
FROM (${bronze_values})
WHERE kind IN ('text', 'date')
GROUP BY column_name
