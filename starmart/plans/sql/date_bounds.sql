SELECT min(day) AS first_date, max(day) AS last_date
FROM (SELECT unnest([purchase_date, ship_date]) AS day FROM cleaned_sales)
