WITH members(dimension, member_id, kept_id) AS (
    SELECT 'location', location_id, min(location_id) OVER (
        PARTITION BY continent, country_or_state, province_or_city, shop_name)
    FROM (${folded_locations})
    UNION ALL
    SELECT 'customer', customer_id, min(customer_id) OVER (PARTITION BY customer_contact_number)
    FROM (${folded_customers})
    UNION ALL
    SELECT 'product', product_id, min(product_id) OVER (
        PARTITION BY pc_make, pc_model, storage_type, storage_capacity, ram)
    FROM (${folded_products})
    UNION ALL
    SELECT 'employee', employee_id, min(employee_id) OVER (
        PARTITION BY sales_person_name, sales_person_department)
    FROM (${folded_employees})
)
SELECT * FROM members WHERE member_id <> kept_id
