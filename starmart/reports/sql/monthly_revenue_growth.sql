WITH totals AS (
    SELECT continent, date_trunc('month', purchase_date)::DATE AS month_start,
           sum(sale_price) AS revenue
    FROM (${dated_facts}) JOIN (${folded_locations}) USING (location_id)
    GROUP BY ALL
),
grid AS (
    SELECT DISTINCT continent, unnest((
        SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM totals
    ))::DATE AS month_start
    FROM totals
),
series AS (
    SELECT continent, month_start, coalesce(revenue, 0) AS total_revenue,
           nullif(lag(total_revenue, 1) OVER in_time, 0) AS month_before,
           nullif(lag(total_revenue, 12) OVER in_time, 0) AS year_before
    FROM grid LEFT JOIN totals USING (continent, month_start)
    WINDOW in_time AS (PARTITION BY continent ORDER BY month_start)
)
SELECT continent, month_start, total_revenue,
       sum(total_revenue) OVER (PARTITION BY continent, year(month_start) ORDER BY month_start)
           AS ytd_revenue,
       (total_revenue - month_before)::DOUBLE / month_before::DOUBLE AS month_growth,
       (total_revenue - year_before)::DOUBLE / year_before::DOUBLE AS year_growth
FROM series
