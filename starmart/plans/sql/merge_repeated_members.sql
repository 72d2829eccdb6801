WITH members(dimension, member_id) AS (
    SELECT 'location', location_id FROM dim_location
    UNION ALL SELECT 'customer', customer_id FROM dim_customer
    UNION ALL SELECT 'product', product_id FROM dim_product
    UNION ALL SELECT 'employee', employee_id FROM dim_employee
),
uses AS (
    SELECT unnest(['location', 'customer', 'product', 'employee']) AS dimension,
           unnest([location_id, customer_id, product_id, employee_id]) AS member_id,
           sale_price
    FROM fact_sales
)
SELECT dimension, coalesce(kept_id, members.member_id) AS member_id,
       count(DISTINCT members.member_id) FILTER (kept_id IS NOT NULL) AS dropped_members,
       count(sale_price) AS fact_rows,
       coalesce(sum(sale_price), 0) AS total_revenue,
       count(sale_price) FILTER (kept_id IS NOT NULL) AS repointed_facts
FROM members
LEFT JOIN (${repeated_members}) USING (dimension, member_id)
LEFT JOIN uses USING (dimension, member_id)
GROUP BY 1, 2
