-- The flat sales, without their ids, that appending all of Silver adds to the stored star.
WITH silver AS (FROM cleaned_sales),
sales AS (
    SELECT * FROM (${keyed_sales})
    WHERE is_complete
    QUALIFY count(DISTINCT details) OVER (PARTITION BY customer) = 1
        OR customer IN (SELECT customer FROM (${stored_customers}))
),
locations AS (
    SELECT * EXCLUDE (location_id) FROM (${stored_locations})
    UNION ALL FROM (${location_members}) ANTI JOIN (${stored_locations}) USING (location)
),
products AS (
    SELECT * EXCLUDE (product_id) FROM (${stored_products})
    UNION ALL FROM (${product_members}) ANTI JOIN (${stored_products}) USING (product)
),
customers AS (
    SELECT * EXCLUDE (customer_id) FROM (${stored_customers})
    UNION ALL FROM (${customer_members}) ANTI JOIN (${stored_customers}) USING (customer)
),
employees AS (
    SELECT * EXCLUDE (employee_id) FROM (${stored_employees})
    UNION ALL FROM (${employee_members}) ANTI JOIN (${stored_employees}) USING (employee)
)
SELECT * FROM (${sales_with_members})
