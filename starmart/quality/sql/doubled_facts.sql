SELECT sale_id, min(sale_id) OVER alike AS original_sale_id, count(*) OVER alike AS copies,
       sale_price
FROM fact_sales
WINDOW alike AS (
    PARTITION BY location_id, customer_id, product_id, employee_id, purchase_date_id, ship_date_id,
        cost_price, sale_price, lower(rtrim(payment_method, ' ')), discount_amount, finance_amount,
        lower(rtrim(channel, ' ')), lower(rtrim(priority, ' ')), cost_of_repairs, credit_score
)
QUALIFY sale_id <> original_sale_id
