-- The rows of the relation "silver" with their folded keys, and whether Gold finds them complete.
SELECT *,
       [lower(rtrim(part, ' '))
        FOR part IN [continent, country_or_state, province_or_city, shop_name]] AS location,
       lower(rtrim(customer_contact_number, ' ')) AS customer,
       [lower(rtrim(part, ' '))
        FOR part IN [customer_name, customer_surname, customer_email_address]] AS details,
       [lower(rtrim(part, ' '))
        FOR part IN [pc_make, pc_model, storage_type, storage_capacity, ram]] AS product,
       [lower(rtrim(part, ' '))
        FOR part IN [sales_person_name, sales_person_department]] AS employee,
       list_count(location || product || employee) = 11
           AND customer || customer_name || customer_surname IS NOT NULL
           AND payment_method || channel || priority IS NOT NULL
           AND cost_price + sale_price + discount_amount + finance_amount + cost_of_repairs
               IS NOT NULL
           AS is_complete
FROM silver
