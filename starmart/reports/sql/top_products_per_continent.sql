SELECT continent, year_number,
       row_number() OVER (
           PARTITION BY continent, year_number
           ORDER BY sum(sale_price) DESC, pc_make, pc_model, storage_capacity, ram
       )::INT AS revenue_rank,
       pc_make, pc_model, storage_capacity, ram,
       count(*) AS units_sold, sum(sale_price) AS total_revenue
FROM (${dated_facts})
JOIN (${folded_locations}) USING (location_id)
JOIN (${folded_products}) USING (product_id)
GROUP BY continent, year_number, pc_make, pc_model, storage_capacity, ram
QUALIFY revenue_rank <= 10
