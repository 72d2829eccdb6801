SELECT table_name, total_rows AS rows_before, 0::BIGINT AS rows_after, column_names,
       CASE WHEN table_name <> 'dim_date' THEN 1::BIGINT END AS next_id
FROM (${create_layers})
WHERE layer = 'Gold'
