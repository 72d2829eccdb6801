SELECT location_id, count(*) AS order_count,
       avg(sale_price::DOUBLE) AS avg_order_value,
       avg((ship_date_id IS NULL)::INT) AS unshipped_share
FROM fact_sales JOIN dim_location USING (location_id)
GROUP BY location_id
