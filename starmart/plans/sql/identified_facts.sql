-- The facts with the values that recognise a sale, named as in keyed_sales.
SELECT sale_id, customer_contact_number AS customer,
       [pc_make, pc_model, storage_type, storage_capacity, ram] AS product,
       purchase_date, sale_price
FROM (${dated_facts})
JOIN (${folded_customers}) USING (customer_id)
JOIN (${folded_products}) USING (product_id)
