SELECT customer_contact_number, pc_make, pc_model, storage_type, storage_capacity, ram,
       purchase_date, sale_price,
       count(*) AS sightings,
       min(load_date_time) AS first_load,
       max(load_date_time) AS last_load,
       last(ship_date ORDER BY load_date_time, ship_date) FILTER (ship_date IS NOT NULL)
           AS ship_date
FROM (${folded_silver})
WHERE customer_contact_number || pc_make || pc_model || storage_type || storage_capacity || ram
          IS NOT NULL
  AND purchase_date IS NOT NULL AND sale_price IS NOT NULL
GROUP BY ALL
