-- One employee per complete key in the relation "sales", which has the columns of keyed_sales.
SELECT employee, unnest(min(struct_pack(sales_person_name, sales_person_department))),
       min(total_sales_per_employee) AS total_sales_per_employee
FROM sales
WHERE list_count(employee) = len(employee)
GROUP BY employee
