WITH silver AS (FROM cleaned_sales),
sales AS (${admitted_sales}),
sizes AS (
    SELECT count(DISTINCT location) AS dim_location, count(DISTINCT customer) AS dim_customer,
           count(DISTINCT product) AS dim_product, count(DISTINCT employee) AS dim_employee,
           count(purchase_date) AS fact_sales
    FROM sales
)
SELECT table_name, total_rows,
       CASE WHEN total_rows > 0 THEN 1::BIGINT END AS min_id,
       nullif(total_rows, 0) AS max_id,
       CASE WHEN table_name = 'fact_sales' THEN 0::BIGINT END AS orphan_rows
FROM sizes UNPIVOT (total_rows FOR table_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_date', coalesce(max(day) - min(day) + 1, 0),
       strftime(min(day), '%Y%m%d')::BIGINT, strftime(max(day), '%Y%m%d')::BIGINT, NULL
FROM (SELECT unnest([purchase_date, ship_date]) AS day FROM sales)
