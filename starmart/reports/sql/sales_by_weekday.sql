SELECT isodow(purchase_date)::INT AS weekday_number, weekday_name,
       count(DISTINCT purchase_date) AS trading_days,
       count(*) AS order_count,
       sum(sale_price) AS total_revenue,
       ((total_revenue * 1000000)::HUGEINT // trading_days)::DECIMAL(31, 0) * 0.000001
           AS revenue_per_day
FROM (${dated_facts})
GROUP BY weekday_number, weekday_name
ORDER BY weekday_number
