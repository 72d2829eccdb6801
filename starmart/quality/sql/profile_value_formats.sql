SELECT column_name,
       regexp_replace(raw_value, '[0-9]', '9', 'g') AS format,
       count(*) AS total_rows,
       count(*) FILTER (NOT is_valid) AS invalid_rows,
       min(raw_value) AS example
FROM (${bronze_values})
WHERE kind <> 'text' AND raw_value IS NOT NULL
GROUP BY ALL
