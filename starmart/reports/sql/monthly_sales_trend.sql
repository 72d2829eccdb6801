SELECT year_number, month_number, month_name,
       count(*) AS order_count, sum(sale_price) AS total_revenue
FROM (${dated_facts})
GROUP BY ALL
ORDER BY ALL
