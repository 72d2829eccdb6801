SELECT file_name, fields[1] AS continent, fields[2] AS country_or_state,
       fields[3] AS province_or_city, fields[4] AS shop_name, fields[5] AS shop_age,
       fields[6] AS pc_make, fields[7] AS pc_model, fields[8] AS storage_type,
       fields[9] AS storage_capacity, fields[10] AS ram, fields[11] AS pc_market_price,
       fields[12] AS customer_name, fields[13] AS customer_surname,
       fields[14] AS customer_contact_number, fields[15] AS customer_email_address,
       fields[16] AS sales_person_name, fields[17] AS sales_person_department,
       fields[18] AS total_sales_per_employee, fields[19] AS cost_price, fields[20] AS sale_price,
       fields[21] AS payment_method, fields[22] AS discount_amount, fields[23] AS purchase_date,
       fields[24] AS ship_date, fields[25] AS finance_amount, fields[26] AS credit_score,
       fields[27] AS channel, fields[28] AS priority, fields[29] AS cost_of_repairs
FROM (${split_lines})
WHERE fields IS NOT NULL
