WITH sales AS (
    SELECT lower(rtrim(priority, ' ')) AS priority, lower(rtrim(channel, ' ')) AS channel,
           ship_date_id, ship.full_date - purchase.full_date AS days
    FROM fact_sales
    LEFT JOIN dim_date AS purchase ON purchase.date_id = purchase_date_id
    LEFT JOIN dim_date AS ship ON ship.date_id = ship_date_id
)
SELECT priority, channel,
       count(*) AS order_count,
       count(*) - count(ship_date_id) AS unshipped,
       count(days) AS timed_orders,
       count(*) FILTER (days < 0) AS negative_lags,
       (sum(days) // nullif(count(days), 0))::INT AS avg_days,
       list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2]::INT AS median_days,
       list(days ORDER BY days NULLS LAST)[(9 * count(days) + 9) // 10]::INT AS p90_days,
       max(days)::INT AS max_days
FROM sales
GROUP BY priority, channel
