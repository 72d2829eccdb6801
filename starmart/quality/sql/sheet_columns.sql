-- The sheet's columns in order, with their kind, length limit and whether Gold requires them.
FROM (VALUES
    (1, 'continent', 'text', 50, true),
    (2, 'country_or_state', 'text', 100, true),
    (3, 'province_or_city', 'text', 100, true),
    (4, 'shop_name', 'text', 150, true),
    (5, 'shop_age', 'int', NULL, false),
    (6, 'pc_make', 'text', 50, true),
    (7, 'pc_model', 'text', 100, true),
    (8, 'storage_type', 'text', 20, true),
    (9, 'storage_capacity', 'text', 20, true),
    (10, 'ram', 'text', 20, true),
    (11, 'pc_market_price', 'money', NULL, false),
    (12, 'customer_name', 'text', 100, true),
    (13, 'customer_surname', 'text', 100, true),
    (14, 'customer_contact_number', 'text', 50, true),
    (15, 'customer_email_address', 'text', 200, false),
    (16, 'sales_person_name', 'text', 100, true),
    (17, 'sales_person_department', 'text', 100, true),
    (18, 'total_sales_per_employee', 'int', NULL, false),
    (19, 'cost_price', 'money', NULL, true),
    (20, 'sale_price', 'money', NULL, true),
    (21, 'payment_method', 'text', 30, true),
    (22, 'discount_amount', 'money', NULL, true),
    (23, 'purchase_date', 'date', NULL, false),
    (24, 'ship_date', 'date', NULL, false),
    (25, 'finance_amount', 'money', NULL, true),
    (26, 'credit_score', 'int', NULL, false),
    (27, 'channel', 'text', 20, true),
    (28, 'priority', 'text', 20, true),
    (29, 'cost_of_repairs', 'money', NULL, true)
) AS sheet_columns(position, column_name, kind, length_limit, required)
