WITH sales AS (
    SELECT customer_id,
           date_trunc('month', purchase_date)::DATE AS month,
           date_trunc('quarter', purchase_date)::DATE AS quarter,
           date_trunc('year', purchase_date)::DATE AS year,
           min(purchase_date) OVER () AS "all"
    FROM (${dated_facts})
)
SELECT period_kind, period_start, count(*) AS order_count, count(DISTINCT customer_id) AS exact
FROM sales UNPIVOT (period_start FOR period_kind IN (month, quarter, year, "all"))
GROUP BY ALL
