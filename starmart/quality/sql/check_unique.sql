WITH copies(table_name, key_kind, sizes) AS (
    SELECT 'dim_location', 'primary', ARRAY(SELECT count(*) FROM dim_location GROUP BY location_id)
    UNION ALL
    SELECT 'dim_customer', 'primary', ARRAY(SELECT count(*) FROM dim_customer GROUP BY customer_id)
    UNION ALL
    SELECT 'dim_product', 'primary', ARRAY(SELECT count(*) FROM dim_product GROUP BY product_id)
    UNION ALL
    SELECT 'dim_employee', 'primary', ARRAY(SELECT count(*) FROM dim_employee GROUP BY employee_id)
    UNION ALL
    SELECT 'dim_date', 'primary', ARRAY(SELECT count(*) FROM dim_date GROUP BY date_id)
    UNION ALL
    SELECT 'fact_sales', 'primary', ARRAY(SELECT count(*) FROM fact_sales GROUP BY sale_id)
    UNION ALL
    SELECT 'dim_location', 'natural', ARRAY(
        SELECT count(*) FROM (${folded_locations})
        GROUP BY continent, country_or_state, province_or_city, shop_name)
    UNION ALL
    SELECT 'dim_customer', 'natural', ARRAY(
        SELECT count(*) FROM (${folded_customers}) GROUP BY customer_contact_number)
    UNION ALL
    SELECT 'dim_product', 'natural', ARRAY(
        SELECT count(*) FROM (${folded_products})
        GROUP BY pc_make, pc_model, storage_type, storage_capacity, ram)
    UNION ALL
    SELECT 'dim_employee', 'natural', ARRAY(
        SELECT count(*) FROM (${folded_employees})
        GROUP BY sales_person_name, sales_person_department)
)
SELECT table_name, key_kind,
       coalesce(list_sum(sizes), 0)::BIGINT AS total_rows,
       len(sizes) AS distinct_keys,
       len([size FOR size IN sizes IF size > 1]) AS repeated_keys,
       coalesce(list_max(sizes), 0) AS max_copies
FROM copies
