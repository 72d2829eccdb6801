-- The dated rows of "sales" as they read through "locations", "products", "customers" and
-- "employees".
SELECT locations.* EXCLUDE (location), products.* EXCLUDE (product),
       customers.* EXCLUDE (customer), employees.* EXCLUDE (employee),
       cost_price, sale_price, payment_method, discount_amount, purchase_date, ship_date,
       finance_amount, credit_score, channel, priority, cost_of_repairs
FROM sales
JOIN locations USING (location)
JOIN products USING (product)
JOIN customers USING (customer)
JOIN employees USING (employee)
WHERE purchase_date IS NOT NULL
