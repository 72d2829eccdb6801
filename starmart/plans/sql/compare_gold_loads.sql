WITH silver AS (FROM cleaned_sales),
complete AS (FROM (${keyed_sales}) WHERE is_complete),
undisputed AS (
    SELECT customer, load_date_time AS since
    FROM complete
    GROUP BY ALL
    HAVING count(DISTINCT details) = 1
),
sales AS (
    SELECT true AS in_full, 0 AS batch, * FROM (${admitted_sales})
    UNION ALL
    SELECT false, epoch_us(load_date_time), * FROM complete
    WHERE load_date_time >= (SELECT min(since) FROM undisputed WHERE customer = complete.customer)
),
members(table_name, in_full, batch, identity, attribute, details) AS (
    SELECT 'dim_location', in_full, batch, location, shop_age, NULL FROM sales
    UNION ALL SELECT 'dim_customer', in_full, batch, [customer], NULL, details FROM sales
    UNION ALL SELECT 'dim_product', in_full, batch, product, pc_market_price, NULL FROM sales
    UNION ALL
    SELECT 'dim_employee', in_full, batch, employee, total_sales_per_employee, NULL FROM sales
),
days AS (
    SELECT in_full, unnest(generate_series(
        min(least(purchase_date, ship_date)), max(greatest(purchase_date, ship_date)),
        INTERVAL 1 DAY
    )) AS day
    FROM sales
    GROUP BY in_full, batch
),
stored(table_name, in_full, identity, content) AS (
    SELECT table_name, in_full, identity,
           first({'attribute': attribute, 'details': details} ORDER BY batch, attribute NULLS LAST)
    FROM members GROUP BY ALL
    UNION ALL SELECT DISTINCT 'dim_date', in_full, [day::VARCHAR], NULL FROM days
    UNION ALL
    SELECT 'fact_sales', in_full,
           location || [customer] || product || employee || [purchase_date, ship_date]::VARCHAR[]
               || [lower(rtrim(part, ' ')) FOR part IN [payment_method, channel, priority]]
               || [cost_price, sale_price, discount_amount, finance_amount, cost_of_repairs,
                   credit_score]::VARCHAR[],
           NULL
    FROM sales WHERE purchase_date IS NOT NULL
),
paired AS (
    SELECT table_name, count(*) FILTER (in_full) AS refreshed,
           count(*) FILTER (NOT in_full) AS appended, count(DISTINCT content) AS contents
    FROM stored GROUP BY table_name, identity
    UNION ALL
    SELECT unnest(['dim_location', 'dim_customer', 'dim_product', 'dim_employee', 'dim_date',
                   'fact_sales']), 0, 0, 0
)
SELECT table_name, sum(least(refreshed, appended))::BIGINT AS pairs,
       count(*) FILTER (contents > 1) AS changed_pairs,
       sum(refreshed)::BIGINT - pairs AS only_full,
       sum(appended)::BIGINT - pairs AS only_incremental
FROM paired
GROUP BY table_name
