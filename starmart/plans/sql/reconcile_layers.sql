WITH silver AS (${typed_bronze}),
layers(layer, total_rows, unshipped) AS (
    SELECT 'Bronze', count(*),
           count(*) FILTER (upper(trim(coalesce(ship_date, ''), ' ')) IN ('', 'N/A'))
    FROM staging_sales
    UNION ALL
    SELECT 'Silver', count(*), count(*) - count(ship_date) FROM silver
    UNION ALL
    SELECT 'Gold', count(*), count(*) - count(ship_date)
    FROM (${admitted_sales})
    WHERE purchase_date IS NOT NULL
)
SELECT *,
       [total_rows, unshipped] = (SELECT [total_rows, unshipped] FROM layers WHERE layer = 'Bronze')
           AS matches_bronze
FROM layers
