WITH bronze AS (FROM staging_sales)
SELECT * FROM (${judged_sales}) WHERE bad_columns IS NOT NULL
