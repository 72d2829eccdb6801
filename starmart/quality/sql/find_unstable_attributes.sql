WITH silver AS (${folded_silver}),
readings(dimension, key_1, key_2, key_3, key_4, key_5, reading) AS (
    SELECT 'location', continent, country_or_state, province_or_city, shop_name, '',
           shop_age::DECIMAL(12, 2)
    FROM silver
    UNION ALL
    SELECT 'product', pc_make, pc_model, storage_type, storage_capacity, ram, pc_market_price
    FROM silver
    UNION ALL
    SELECT 'employee', sales_person_name, sales_person_department, '', '', '',
           total_sales_per_employee
    FROM silver
)
SELECT * EXCLUDE (reading),
       count(DISTINCT reading) AS variants, min(reading) AS min_value, max(reading) AS max_value
FROM readings
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
HAVING variants > 1
