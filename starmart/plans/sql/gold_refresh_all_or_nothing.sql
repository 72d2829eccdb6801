WITH silver AS (FROM cleaned_sales),
numbers AS (
    SELECT load_date_time,
           count(*) AS offered,
           count(*) FILTER (NOT is_complete) AS incomplete,
           customer IS NOT NULL AND count(DISTINCT details) > 1 AS conflicting,
           count(purchase_date) AS dated,
           sum(if(purchase_date IS NULL, 0, sale_price)) AS revenue
    FROM (${keyed_sales})
    GROUP BY load_date_time, customer
),
loads AS (
    SELECT load_date_time,
           sum(offered)::BIGINT AS offered_rows,
           sum(incomplete)::BIGINT AS null_rows,
           count(*) FILTER (conflicting) AS conflicting_numbers,
           null_rows + conflicting_numbers = 0 AS accepted,
           sum(dated)::BIGINT AS dated,
           sum(revenue) AS revenue
    FROM numbers
    GROUP BY load_date_time
)
SELECT * EXCLUDE (dated, revenue),
       coalesce(arg_max(dated, load_date_time) FILTER (accepted) OVER so_far, 0) AS fact_rows,
       coalesce(arg_max(revenue, load_date_time) FILTER (accepted) OVER so_far, 0) AS total_revenue
FROM loads
WINDOW so_far AS (ORDER BY load_date_time)
