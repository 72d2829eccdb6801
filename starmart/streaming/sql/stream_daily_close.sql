WITH sales AS (
    SELECT purchase_date, sale_price,
           make_timestamp(epoch_us(load_date_time))::DATE AS loaded_on,
           loaded_on - purchase_date > 45 AS is_late
    FROM cleaned_sales
    WHERE purchase_date IS NOT NULL AND sale_price IS NOT NULL
)
SELECT purchase_date,
       count(*) FILTER (NOT is_late) AS order_count,
       sum(if(is_late, 0, sale_price)) AS total_revenue,
       count(*) FILTER (is_late) AS late_orders,
       sum(if(is_late, sale_price, 0)) AS late_revenue,
       (SELECT max(loaded_on) FROM sales) - purchase_date > 45 AS is_final
FROM sales
GROUP BY purchase_date
