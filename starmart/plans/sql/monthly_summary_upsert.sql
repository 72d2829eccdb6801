WITH sales AS (
    SELECT continent, purchase_date, sale_price, 'unchanged' AS alone
    FROM (${dated_facts}) JOIN (${folded_locations}) USING (location_id)
    UNION ALL
    SELECT continent, purchase_date, sale_price, 'inserted' FROM (${folded_silver})
)
SELECT continent, date_trunc('month', purchase_date)::DATE AS month_start,
       count(*) AS order_count, sum(sale_price) AS total_revenue,
       if(count(DISTINCT alone) = 2, 'updated', min(alone)) AS merge_action
FROM sales
WHERE COLUMNS(*) IS NOT NULL
GROUP BY continent, month_start
