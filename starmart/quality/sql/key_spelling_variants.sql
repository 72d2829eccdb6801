SELECT column_name,
       lower(rtrim(raw_value, ' ')) AS folded_value,
       count(DISTINCT raw_value) AS spellings,
       min(raw_value) AS least_spelling,
       count(*) AS total_rows
FROM (${silver_values})
WHERE column_name IN (
    'continent', 'country_or_state', 'province_or_city', 'shop_name', 'pc_make', 'pc_model',
    'storage_type', 'storage_capacity', 'ram', 'customer_contact_number', 'sales_person_name',
    'sales_person_department'
)
GROUP BY ALL
HAVING spellings > 1
