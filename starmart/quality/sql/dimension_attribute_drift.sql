WITH silver AS (${folded_silver}),
readings(dimension, member_id, stored_value, reading) AS (
    SELECT 'location', location_id, member.shop_age::DECIMAL(12, 2), silver.shop_age::DECIMAL(12, 2)
    FROM (${folded_locations}) AS member
    JOIN silver USING (continent, country_or_state, province_or_city, shop_name)
    UNION ALL
    SELECT 'product', product_id, member.pc_market_price, silver.pc_market_price
    FROM (${folded_products}) AS member
    JOIN silver USING (pc_make, pc_model, storage_type, storage_capacity, ram)
    UNION ALL
    SELECT 'employee', employee_id, member.total_sales_per_employee, silver.total_sales_per_employee
    FROM (${folded_employees}) AS member
    JOIN silver USING (sales_person_name, sales_person_department)
)
SELECT dimension, member_id, stored_value, min(reading) AS incoming_value, count(*) AS silver_rows
FROM readings
GROUP BY dimension, member_id, stored_value
HAVING incoming_value IS NOT NULL AND (stored_value IS NULL OR stored_value > incoming_value)
