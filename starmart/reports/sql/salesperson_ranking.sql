SELECT *,
       rank() OVER (PARTITION BY sales_person_department ORDER BY total_revenue DESC)
           AS department_rank,
       total_revenue::DOUBLE
           / nullif(sum(total_revenue) OVER (PARTITION BY sales_person_department), 0)::DOUBLE
           AS revenue_share
FROM (
    SELECT employee_id, sales_person_name,
           lower(rtrim(sales_person_department, ' ')) AS sales_person_department,
           count(sale_id) AS order_count, coalesce(sum(sale_price), 0) AS total_revenue
    FROM dim_employee LEFT JOIN fact_sales USING (employee_id)
    GROUP BY ALL
)
