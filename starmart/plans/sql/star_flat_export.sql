SELECT sale_id, continent, country_or_state, province_or_city, shop_name, shop_age, pc_make,
       pc_model, storage_type, storage_capacity, ram, pc_market_price, customer_name,
       customer_surname, customer_contact_number, customer_email_address, sales_person_name,
       sales_person_department, total_sales_per_employee, cost_price, sale_price, payment_method,
       discount_amount, purchase.full_date AS purchase_date, ship.full_date AS ship_date,
       finance_amount, credit_score, channel, priority, cost_of_repairs
FROM fact_sales
LEFT JOIN dim_location USING (location_id)
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_employee USING (employee_id)
LEFT JOIN dim_date AS purchase ON purchase.date_id = purchase_date_id
LEFT JOIN dim_date AS ship ON ship.date_id = ship_date_id
