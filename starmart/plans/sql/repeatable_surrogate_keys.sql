SELECT (SELECT coalesce(max(sale_id), 0) FROM fact_sales) + row_number() OVER (
           ORDER BY purchase_date NULLS FIRST, customer_contact_number NULLS FIRST,
                    pc_make NULLS FIRST, pc_model NULLS FIRST, sale_price NULLS FIRST
       ) AS sale_id,
       purchase_date, customer_contact_number, pc_make, pc_model, sale_price
FROM cleaned_sales
