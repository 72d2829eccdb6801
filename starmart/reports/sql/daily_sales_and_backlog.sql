WITH sales AS (
    SELECT purchase_date,
           CASE WHEN ship_date IS NOT NULL THEN greatest(purchase_date, ship_date) END AS closing,
           count(*) AS orders, sum(sale_price) AS amount
    FROM (${dated_facts})
    WHERE ship_date_id IS NULL OR ship_date IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT unnest(generate_series(
        min(purchase_date), max(coalesce(closing, purchase_date)), INTERVAL 1 DAY
    ))::DATE AS full_date
    FROM sales
)
SELECT full_date,
       sum(if(purchase_date = full_date, orders, 0))::BIGINT AS purchased,
       sum(if(closing = full_date, orders, 0))::BIGINT AS closed,
       sum(if(purchase_date = full_date, amount, 0)) AS revenue,
       sum(if(purchase_date > full_date - 7, amount, 0)) AS revenue_7d,
       sum(if(closing <= full_date, 0, orders))::BIGINT AS open_orders,
       sum(if(closing <= full_date, 0, amount)) AS open_revenue
FROM days JOIN sales ON purchase_date <= full_date
GROUP BY full_date
