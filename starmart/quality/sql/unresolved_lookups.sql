WITH silver AS (${folded_silver}),
wanted AS (
    FROM (
        SELECT load_date_time, sale_price,
               [continent, country_or_state, province_or_city, shop_name] AS location,
               [customer_contact_number] AS customer,
               [pc_make, pc_model, storage_type, storage_capacity, ram] AS product,
               [sales_person_name, sales_person_department] AS employee,
               [purchase_date::VARCHAR] AS purchase_date,
               [ship_date::VARCHAR] AS ship_date
        FROM silver
    ) UNPIVOT (parts FOR lookup_name IN (COLUMNS(* EXCLUDE (load_date_time, sale_price))))
),
offered(lookup_name, parts) AS (
    SELECT 'location', [continent, country_or_state, province_or_city, shop_name]
    FROM (${folded_locations})
    UNION SELECT 'customer', [customer_contact_number] FROM (${folded_customers})
    UNION SELECT 'product', [pc_make, pc_model, storage_type, storage_capacity, ram]
    FROM (${folded_products})
    UNION SELECT 'employee', [sales_person_name, sales_person_department] FROM (${folded_employees})
    UNION SELECT unnest(['purchase_date', 'ship_date']), [full_date::VARCHAR] FROM dim_date
),
judged AS (
    SELECT wanted.*,
           list_count(wanted.parts) < len(wanted.parts) AS has_null,
           NOT has_null AND offered.parts IS NULL AS unmatched
    FROM wanted LEFT JOIN offered USING (lookup_name, parts)
)
SELECT load_date_time, lookup_name,
       count(*) FILTER (has_null) AS null_rows,
       count(*) FILTER (unmatched) AS unmatched_rows,
       count(DISTINCT parts) FILTER (unmatched) AS unmatched_keys,
       coalesce(sum(sale_price) FILTER (unmatched), 0) AS unmatched_revenue
FROM judged
GROUP BY ALL
