SELECT * REPLACE (min(load_date_time) AS load_date_time), count(*) AS copies
FROM (
    SELECT * REPLACE (
        trim(continent, ' ') AS continent,
        trim(country_or_state, ' ') AS country_or_state,
        trim(province_or_city, ' ') AS province_or_city,
        trim(shop_name, ' ') AS shop_name,
        trim(pc_make, ' ') AS pc_make,
        trim(pc_model, ' ') AS pc_model,
        trim(storage_type, ' ') AS storage_type,
        trim(storage_capacity, ' ') AS storage_capacity,
        trim(ram, ' ') AS ram,
        trim(customer_name, ' ') AS customer_name,
        trim(customer_surname, ' ') AS customer_surname,
        trim(customer_contact_number, ' ') AS customer_contact_number,
        trim(customer_email_address, ' ') AS customer_email_address,
        trim(sales_person_name, ' ') AS sales_person_name,
        trim(sales_person_department, ' ') AS sales_person_department,
        trim(payment_method, ' ') AS payment_method,
        trim(channel, ' ') AS channel,
        trim(priority, ' ') AS priority
    )
    FROM cleaned_sales
)
GROUP BY ALL
