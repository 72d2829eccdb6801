-- Silver with the text of its dimensions folded.
SELECT * REPLACE (
    lower(rtrim(continent, ' ')) AS continent,
    lower(rtrim(country_or_state, ' ')) AS country_or_state,
    lower(rtrim(province_or_city, ' ')) AS province_or_city,
    lower(rtrim(shop_name, ' ')) AS shop_name,
    lower(rtrim(pc_make, ' ')) AS pc_make,
    lower(rtrim(pc_model, ' ')) AS pc_model,
    lower(rtrim(storage_type, ' ')) AS storage_type,
    lower(rtrim(storage_capacity, ' ')) AS storage_capacity,
    lower(rtrim(ram, ' ')) AS ram,
    lower(rtrim(customer_name, ' ')) AS customer_name,
    lower(rtrim(customer_surname, ' ')) AS customer_surname,
    lower(rtrim(customer_contact_number, ' ')) AS customer_contact_number,
    lower(rtrim(customer_email_address, ' ')) AS customer_email_address,
    lower(rtrim(sales_person_name, ' ')) AS sales_person_name,
    lower(rtrim(sales_person_department, ' ')) AS sales_person_department
)
FROM cleaned_sales
