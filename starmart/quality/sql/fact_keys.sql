-- Each fact with the names of its foreign keys that have no dimension row.
SELECT *, concat_ws(',',
    CASE WHEN location_id NOT IN (SELECT location_id FROM dim_location) THEN 'location_id' END,
    CASE WHEN customer_id NOT IN (SELECT customer_id FROM dim_customer) THEN 'customer_id' END,
    CASE WHEN product_id NOT IN (SELECT product_id FROM dim_product) THEN 'product_id' END,
    CASE WHEN employee_id NOT IN (SELECT employee_id FROM dim_employee) THEN 'employee_id' END,
    CASE WHEN purchase_date_id NOT IN (SELECT date_id FROM dim_date) THEN 'purchase_date_id' END,
    CASE WHEN ship_date_id IS NOT NULL AND ship_date_id NOT IN (SELECT date_id FROM dim_date)
         THEN 'ship_date_id' END
) AS broken_keys
FROM fact_sales
