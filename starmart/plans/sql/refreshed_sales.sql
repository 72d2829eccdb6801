-- The flat sales, without their ids, after a full refresh.
WITH silver AS (FROM cleaned_sales),
sales AS (${admitted_sales}),
locations AS (${location_members}),
products AS (${product_members}),
customers AS (${customer_members}),
employees AS (${employee_members})
SELECT * FROM (${sales_with_members})
