SELECT purchases, count(*) AS customers, coalesce(sum(spent), 0) AS total_revenue
FROM (
    SELECT count(sale_id) AS purchases, sum(sale_price) AS spent
    FROM dim_customer LEFT JOIN fact_sales USING (customer_id)
    GROUP BY customer_id
)
GROUP BY purchases
