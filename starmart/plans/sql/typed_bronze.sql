WITH bronze AS (FROM staging_sales)
SELECT * FROM (${typed_sales})
