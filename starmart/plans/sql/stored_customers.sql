-- For each folded key, the stored customer with the least id.
FROM (
    SELECT lower(rtrim(customer_contact_number, ' ')) AS customer, *
    FROM dim_customer
)
QUALIFY customer_id = min(customer_id) OVER (PARTITION BY customer)
