SELECT floor(credit_score / 50)::BIGINT * 50 AS score_band,
       count(*) AS order_count,
       count(*) FILTER (finance_amount > 0) AS financed_orders,
       sum(sale_price) AS total_revenue,
       sum(finance_amount) AS total_financed,
       total_financed::DOUBLE / nullif(total_revenue, 0)::DOUBLE AS financed_share
FROM fact_sales
GROUP BY score_band
