SELECT column_name, count(load_date_time) - count(raw_value) AS violations
FROM (${silver_values})
WHERE required OR column_name = 'purchase_date'
GROUP BY column_name
