SELECT column_name,
       count(*) FILTER (raw_value LIKE ' %') AS leading_count,
       count(*) FILTER (raw_value LIKE '% ') AS trailing_count
FROM (${silver_values})
WHERE kind = 'text'
GROUP BY column_name
