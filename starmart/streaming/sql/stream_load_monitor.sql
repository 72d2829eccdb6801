WITH silver AS (FROM cleaned_sales)
SELECT load_date_time,
       count(*) AS total_rows,
       count(*) - count(ship_date) AS null_ship_dates,
       count(*) - count(purchase_date) AS null_purchase_dates,
       count(*) FILTER (NOT is_complete) AS incomplete_rows,
       count(*) FILTER (make_timestamp(epoch_us(load_date_time))::DATE - purchase_date > 45)
           AS late_rows,
       min(purchase_date) AS first_purchase,
       max(purchase_date) AS last_purchase
FROM (${keyed_sales})
GROUP BY load_date_time
