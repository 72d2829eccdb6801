-- Every value of the relation "bronze", with its row and whether Silver can hold it.
SELECT *,
       raw_value IS NULL OR CASE kind
           WHEN 'text' THEN length(rtrim(raw_value, ' ')) <= length_limit
           WHEN 'int' THEN regexp_full_match(trimmed, '[+-]?[0-9]+')
               AND TRY_CAST(trimmed AS INTEGER) IS NOT NULL
           WHEN 'money' THEN regexp_full_match(trimmed, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
               AND coalesce(abs(TRY_CAST(trimmed AS DECIMAL(38, 2))) < 100000000, false)
           ELSE column_name = 'ship_date' AND upper(trimmed) IN ('', 'N/A')
               OR regexp_full_match(trimmed[:19], '\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})?')
               AND trimmed[:4] <> '0000'
               AND TRY_CAST(trimmed[:10] AS DATE) IS NOT NULL
       END AS is_valid
FROM (
    SELECT *, trim(raw_value, ' ') AS trimmed
    FROM (SELECT row_number() OVER () AS row_no, bronze AS sale, * FROM bronze)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, sale))))
)
JOIN (${sheet_columns}) USING (column_name)
