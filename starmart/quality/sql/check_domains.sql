SELECT column_name,
       count(*) FILTER (NOT is_valid) AS violations,
       max(length(rtrim(raw_value, ' ')))::INT AS max_length
FROM (${bronze_values})
GROUP BY column_name
