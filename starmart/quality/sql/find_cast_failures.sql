SELECT column_name, raw_value, count(*) AS total_rows, is_valid AS repairable
FROM (${bronze_values})
WHERE kind <> 'text' AND raw_value IS NOT NULL
  AND (NOT is_valid OR kind = 'date' AND length(trimmed) NOT IN (10, 19))
GROUP BY ALL
