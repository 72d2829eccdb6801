-- One customer per undisputed number in the relation "sales", which has the columns of keyed_sales.
SELECT customer, unnest(min(struct_pack(
           customer_name, customer_surname, customer_contact_number, customer_email_address
       )))
FROM sales
WHERE customer || customer_name || customer_surname IS NOT NULL
GROUP BY customer
HAVING count(DISTINCT details) = 1
