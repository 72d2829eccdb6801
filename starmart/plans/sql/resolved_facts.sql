-- The facts, without their ids, that Silver gives against the stored dimensions.
WITH silver AS (FROM cleaned_sales)
SELECT location_id, customer_id, product_id, employee_id,
       purchase.date_id AS purchase_date_id, ship.date_id AS ship_date_id,
       cost_price, sale_price, payment_method, discount_amount, finance_amount, channel, priority,
       cost_of_repairs, credit_score
FROM (${keyed_sales})
JOIN (${stored_locations}) USING (location)
JOIN (${stored_customers}) USING (customer)
JOIN (${stored_products}) USING (product)
JOIN (${stored_employees}) USING (employee)
JOIN dim_date AS purchase ON purchase.full_date = purchase_date
LEFT JOIN dim_date AS ship ON ship.full_date = ship_date
WHERE payment_method || channel || priority IS NOT NULL
  AND cost_price + sale_price + discount_amount + finance_amount + cost_of_repairs IS NOT NULL
