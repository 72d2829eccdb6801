-- The facts, without their ids, that the Silver stream adds to the star.
WITH silver AS (${folded_silver})
SELECT continent, country_or_state, province_or_city, shop_name, pc_make, pc_model, storage_type,
       storage_capacity, ram, customer_contact_number, sales_person_name, sales_person_department,
       purchase_date, ship_date, sale_price
FROM (${keyed_sales})
WHERE is_complete AND purchase_date IS NOT NULL
