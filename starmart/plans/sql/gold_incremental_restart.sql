WITH silver AS (FROM cleaned_sales),
complete AS (FROM (${keyed_sales}) WHERE is_complete),
undisputed AS (
    SELECT customer, load_date_time AS since
    FROM complete
    GROUP BY ALL
    HAVING count(DISTINCT details) = 1
),
sales AS (
    FROM complete
    WHERE customer IN (SELECT customer FROM (${stored_customers}))
       OR load_date_time >= (SELECT min(since) FROM undisputed WHERE customer = complete.customer)
),
days AS (
    SELECT load_date_time, unnest(generate_series(
        min(least(purchase_date, ship_date)), max(greatest(purchase_date, ship_date)),
        INTERVAL 1 DAY
    ))::DATE AS full_date
    FROM sales
    GROUP BY load_date_time
),
events(kind, load_date_time) AS (
    SELECT 'offered', load_date_time FROM silver
    UNION ALL SELECT 'admitted', load_date_time FROM sales
    UNION ALL SELECT 'fact', load_date_time FROM sales WHERE purchase_date IS NOT NULL
    UNION ALL SELECT 'day', min(load_date_time)
    FROM days ANTI JOIN dim_date USING (full_date) GROUP BY full_date
    UNION ALL SELECT 'location', min(load_date_time)
    FROM sales ANTI JOIN (${stored_locations}) USING (location) GROUP BY location
    UNION ALL SELECT 'customer', min(load_date_time)
    FROM sales ANTI JOIN (${stored_customers}) USING (customer) GROUP BY customer
    UNION ALL SELECT 'product', min(load_date_time)
    FROM sales ANTI JOIN (${stored_products}) USING (product) GROUP BY product
    UNION ALL SELECT 'employee', min(load_date_time)
    FROM sales ANTI JOIN (${stored_employees}) USING (employee) GROUP BY employee
)
SELECT load_date_time,
       count(*) FILTER (kind = 'offered') - count(*) FILTER (kind = 'admitted') AS set_aside_rows,
       count(*) FILTER (kind = 'day') AS new_days,
       count(*) FILTER (kind = 'location') AS new_locations,
       count(*) FILTER (kind = 'customer') AS new_customers,
       count(*) FILTER (kind = 'product') AS new_products,
       count(*) FILTER (kind = 'employee') AS new_employees,
       count(*) FILTER (kind = 'fact') AS new_facts
FROM events
GROUP BY load_date_time
