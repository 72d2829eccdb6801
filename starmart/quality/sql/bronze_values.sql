-- Every stored Bronze value with its verdict. A column of an empty table has one row, of nulls.
WITH bronze AS (FROM staging_sales)
SELECT column_name, sheet.kind, row_no, raw_value, trimmed, is_valid
FROM (${sheet_columns}) AS sheet
LEFT JOIN (${judged_values}) USING (column_name)
