WITH silver AS (FROM cleaned_sales)
SELECT * EXCLUDE (location, customer, details, product, employee, is_complete)
FROM (${keyed_sales})
ANTI JOIN (${identified_facts}) USING (customer, product, purchase_date, sale_price)
