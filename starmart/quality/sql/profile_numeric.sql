WITH parsed AS (
    SELECT *, TRY_CAST(trimmed AS DECIMAL(38, 2)) AS wide,
           CASE WHEN regexp_full_match(trimmed, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN TRY_CAST(wide AS DECIMAL(12, 2)) END AS number
    FROM (${bronze_values})
    WHERE kind IN ('int', 'money')
)
SELECT column_name,
       count(row_no) - count(raw_value) AS null_count,
       count(raw_value) - count(number) AS non_numeric_count,
       min(number) AS min_value,
       max(number) AS max_value
FROM parsed
GROUP BY column_name
