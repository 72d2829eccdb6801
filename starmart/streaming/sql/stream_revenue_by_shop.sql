SELECT location_id, continent, shop_name,
       count(*) AS order_count,
       count(*) - count(ship_date_id) AS unshipped,
       sum(sale_price) AS total_revenue
FROM fact_sales JOIN dim_location USING (location_id)
GROUP BY ALL
