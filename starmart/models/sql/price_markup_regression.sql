WITH sales AS (
    SELECT pc_make, cost_price::DOUBLE AS cost, sale_price::DOUBLE AS price
    FROM fact_sales JOIN (${folded_products}) USING (product_id)
),
fitted AS (
    SELECT pc_make, regr_slope(price, cost) AS slope, regr_intercept(price, cost) AS intercept
    FROM sales
    GROUP BY pc_make
    HAVING count(*) >= 3 AND min(cost) < max(cost)
)
SELECT pc_make, count(*) AS order_count, slope, intercept,
       sqrt(avg((price - intercept - slope * cost) ** 2)) AS rmse
FROM sales LEFT JOIN fitted USING (pc_make)
GROUP BY pc_make, slope, intercept
