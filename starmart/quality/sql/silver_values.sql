-- Every Silver value as text. A column of an empty table has one row, of nulls.
SELECT *
FROM (${sheet_columns})
LEFT JOIN (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM cleaned_sales)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (load_date_time))))
) USING (column_name)
