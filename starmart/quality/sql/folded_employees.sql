SELECT employee_id, lower(rtrim(COLUMNS('^sales_person'), ' ')), total_sales_per_employee
FROM dim_employee
