SELECT min(continent) AS continent,
       count(*) AS order_count,
       sum(sale_price) AS total_revenue,
       ((total_revenue * 1000000)::HUGEINT // order_count)::DECIMAL(31, 0) * 0.000001
           AS avg_order_value
FROM fact_sales JOIN dim_location USING (location_id)
GROUP BY lower(rtrim(continent, ' '))
ORDER BY total_revenue DESC
