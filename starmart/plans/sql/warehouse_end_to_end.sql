WITH bronze AS (${csv_ingest}),
silver AS (${typed_sales})
SELECT location[1] AS continent,
       year(purchase_date)::SMALLINT AS year_number,
       month(purchase_date)::TINYINT AS month_number,
       count(*) AS order_count,
       count(*) - count(ship_date) AS unshipped,
       count(DISTINCT customer) AS customers,
       sum(sale_price) AS total_revenue
FROM (${admitted_sales})
WHERE purchase_date IS NOT NULL
GROUP BY ALL
