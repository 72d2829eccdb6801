WITH sold AS (
    SELECT [pc_make, pc_model, storage_capacity, ram] AS spelling,
           [lower(rtrim(part, ' ')) FOR part IN [pc_make, pc_model, storage_capacity, ram]] AS name,
           sale_price
    FROM fact_sales JOIN dim_product USING (product_id)
)
SELECT min(spelling)[1] AS pc_make, min(spelling)[2] AS pc_model,
       min(spelling)[3] AS storage_capacity, min(spelling)[4] AS ram,
       count(*) AS units_sold, sum(sale_price) AS total_revenue
FROM sold
GROUP BY name
ORDER BY total_revenue DESC, name
LIMIT 10
