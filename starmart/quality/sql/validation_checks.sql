SELECT 'Bronze - StagingSales' AS check_name, count(*) AS total_rows,
       NULL::BIGINT AS null_ship_dates
FROM staging_sales
UNION ALL
SELECT 'Silver - CleanedSales', count(*), sum((ship_date IS NULL)::INT)::BIGINT FROM cleaned_sales
UNION ALL SELECT 'DimLocation', count(*), NULL FROM dim_location
UNION ALL SELECT 'DimCustomer', count(*), NULL FROM dim_customer
UNION ALL SELECT 'DimProduct', count(*), NULL FROM dim_product
UNION ALL SELECT 'DimEmployee', count(*), NULL FROM dim_employee
UNION ALL SELECT 'DimDate', count(*), NULL FROM dim_date
UNION ALL SELECT 'FactSales', count(*), sum((ship_date_id IS NULL)::INT)::BIGINT FROM fact_sales
