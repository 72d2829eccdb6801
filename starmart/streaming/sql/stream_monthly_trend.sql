SELECT year(purchase_date)::SMALLINT AS year_number,
       month(purchase_date)::TINYINT AS month_number,
       monthname(purchase_date) AS month_name,
       count(*) AS order_count, sum(sale_price) AS total_revenue
FROM cleaned_sales
WHERE purchase_date IS NOT NULL AND sale_price IS NOT NULL
GROUP BY ALL
