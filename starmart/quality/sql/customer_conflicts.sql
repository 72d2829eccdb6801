SELECT customer_contact_number, customer_name, customer_surname, customer_email_address,
       count(*) AS total_rows,
       count(*) OVER (PARTITION BY customer_contact_number) AS variants,
       customer_contact_number IN (SELECT customer_contact_number FROM (${folded_customers}))
           AS is_stored
FROM (${folded_silver})
WHERE customer_contact_number || customer_name || customer_surname IS NOT NULL
GROUP BY customer_contact_number, customer_name, customer_surname, customer_email_address
QUALIFY variants > 1
