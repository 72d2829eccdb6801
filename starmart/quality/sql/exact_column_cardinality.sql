SELECT column_name, count(raw_value) AS non_null_rows, count(DISTINCT raw_value) AS exact
FROM (${bronze_values})
GROUP BY column_name
