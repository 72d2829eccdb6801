SELECT *, order_count::DOUBLE / sum(order_count) OVER (PARTITION BY purchase_month) AS order_share
FROM (
    SELECT date_trunc('month', purchase_date)::DATE AS purchase_month,
           date_trunc('month', ship_date)::DATE AS ship_month,
           count(*) AS order_count, sum(sale_price) AS total_revenue
    FROM (${dated_facts})
    WHERE ship_date_id IS NULL OR ship_date IS NOT NULL
    GROUP BY ALL
)
