WITH silver AS (${typed_bronze}),
outcomes(outcome, sale_price) AS (
    SELECT 'invalid ' || bad_columns,
           CASE WHEN NOT contains(bad_columns, 'sale_price')
                THEN TRY_CAST(sale_price AS DECIMAL(10, 2)) END
    FROM (${silver_rejects})
    UNION ALL
    SELECT CASE WHEN NOT is_complete THEN 'null in ' || null_columns
                WHEN count(DISTINCT details) FILTER (is_complete) OVER (PARTITION BY customer) > 1
                    THEN 'conflicting customer details'
                WHEN purchase_date IS NULL THEN 'no purchase date'
                ELSE 'loaded' END,
           sale_price
    FROM (
        SELECT *, (
            SELECT string_agg(column_name, ',' ORDER BY position)
            FROM (${sheet_columns})
            WHERE required AND json_type(to_json(sale), column_name) = 'NULL'
        ) AS null_columns
        FROM (${keyed_sales}) AS sale
    )
)
SELECT outcome, count(*) AS total_rows, coalesce(sum(sale_price), 0) AS total_revenue
FROM outcomes
GROUP BY outcome
