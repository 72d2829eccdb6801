SELECT list_count([continent, country_or_state, province_or_city, shop_name])::INT AS depth,
       continent, country_or_state, province_or_city, shop_name,
       count(*) AS order_count,
       count(DISTINCT customer_id) AS customers,
       sum(sale_price) AS total_revenue
FROM fact_sales JOIN (${folded_locations}) USING (location_id)
GROUP BY ROLLUP (continent, country_or_state, province_or_city, shop_name)
HAVING order_count > 0
