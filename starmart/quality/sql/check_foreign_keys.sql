WITH used AS (
    SELECT key_name, id, sale_price, contains(broken_keys, key_name) AS is_orphan
    FROM (${fact_keys}) UNPIVOT (id FOR key_name IN (
        location_id, customer_id, product_id, employee_id, purchase_date_id, ship_date_id))
)
SELECT key_name,
       count(id) AS checked_rows,
       count(*) FILTER (is_orphan) AS orphans,
       count(DISTINCT id) FILTER (is_orphan) AS missing_ids,
       coalesce(sum(sale_price) FILTER (is_orphan), 0) AS orphan_revenue
FROM unnest([
    'location_id', 'customer_id', 'product_id', 'employee_id', 'purchase_date_id', 'ship_date_id'
]) AS foreign_keys(key_name)
LEFT JOIN used USING (key_name)
GROUP BY key_name
