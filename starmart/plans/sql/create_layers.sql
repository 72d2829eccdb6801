WITH counted(table_name, layer, total_rows) AS (
    SELECT 'staging_sales', 'Bronze', count(*) FROM staging_sales
    UNION ALL SELECT 'cleaned_sales', 'Silver', count(*) FROM cleaned_sales
    UNION ALL SELECT 'dim_location', 'Gold', count(*) FROM dim_location
    UNION ALL SELECT 'dim_customer', 'Gold', count(*) FROM dim_customer
    UNION ALL SELECT 'dim_product', 'Gold', count(*) FROM dim_product
    UNION ALL SELECT 'dim_employee', 'Gold', count(*) FROM dim_employee
    UNION ALL SELECT 'dim_date', 'Gold', count(*) FROM dim_date
    UNION ALL SELECT 'fact_sales', 'Gold', count(*) FROM fact_sales
)
SELECT table_name, layer,
       string_agg(column_name, ',' ORDER BY ordinal_position) AS column_names, total_rows
FROM counted JOIN information_schema.columns USING (table_name)
GROUP BY ALL
