SELECT if(ship_date_id IS NULL, 'Not Yet Shipped', 'Shipped') AS shipment_status,
       count(*) AS order_count, sum(sale_price) AS total_revenue
FROM fact_sales
GROUP BY ALL
