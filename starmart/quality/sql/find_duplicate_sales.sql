SELECT customer_contact_number, pc_make, pc_model, storage_type, storage_capacity, ram,
       purchase_date, sale_price, count(*) AS copies
FROM (${folded_silver})
GROUP BY ALL
HAVING copies > 1
