SELECT min(sales_person_department) AS sales_person_department,
       count(*) AS order_count, sum(sale_price) AS total_revenue
FROM fact_sales JOIN dim_employee USING (employee_id)
GROUP BY lower(rtrim(sales_person_department, ' '))
ORDER BY total_revenue DESC
