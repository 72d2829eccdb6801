-- For each folded key, the stored employee with the least id.
FROM (
    SELECT [lower(rtrim(part, ' '))
            FOR part IN [sales_person_name, sales_person_department]] AS employee, *
    FROM dim_employee
)
QUALIFY employee_id = min(employee_id) OVER (PARTITION BY employee)
