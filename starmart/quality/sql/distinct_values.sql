SELECT column_name, raw_value, count(*) AS total_rows
FROM staging_sales UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
