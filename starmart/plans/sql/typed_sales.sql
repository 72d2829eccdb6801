-- The valid rows of the relation "bronze" in their Silver types.
SELECT * EXCLUDE (bad_columns) REPLACE (
    TRY_CAST(shop_age AS INT) AS shop_age,
    TRY_CAST(pc_market_price AS DECIMAL(10, 2)) AS pc_market_price,
    TRY_CAST(total_sales_per_employee AS INT) AS total_sales_per_employee,
    TRY_CAST(cost_price AS DECIMAL(10, 2)) AS cost_price,
    TRY_CAST(sale_price AS DECIMAL(10, 2)) AS sale_price,
    TRY_CAST(discount_amount AS DECIMAL(10, 2)) AS discount_amount,
    TRY_CAST(trim(purchase_date)[:10] AS DATE) AS purchase_date,
    TRY_CAST(trim(ship_date)[:10] AS DATE) AS ship_date,
    TRY_CAST(finance_amount AS DECIMAL(10, 2)) AS finance_amount,
    TRY_CAST(credit_score AS INT) AS credit_score,
    TRY_CAST(cost_of_repairs AS DECIMAL(10, 2)) AS cost_of_repairs
)
FROM (${judged_sales})
WHERE bad_columns IS NULL
