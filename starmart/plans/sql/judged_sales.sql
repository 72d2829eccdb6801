-- The rows of the relation "bronze", with their invalid columns or else null.
SELECT unnest(sale), bad_columns
FROM (
    SELECT sale, string_agg(column_name, ',' ORDER BY position) FILTER (NOT is_valid) AS bad_columns
    FROM (${judged_values})
    GROUP BY row_no, sale
)
