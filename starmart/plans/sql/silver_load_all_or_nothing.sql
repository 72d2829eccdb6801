WITH bronze AS (${stream_csv_ingest}),
good AS (
    SELECT file_name, count(*) AS good_lines, count(*) - count(ship_date) AS unshipped
    FROM (${typed_sales})
    GROUP BY file_name
)
SELECT file_name, data_lines,
       data_lines - coalesce(good_lines, 0) AS bad_lines,
       bad_lines = 0 AS accepted,
       if(accepted, data_lines, 0) AS silver_rows,
       if(accepted, coalesce(unshipped, 0), 0) AS null_ship_dates
FROM (${csv_ingest_audit}) LEFT JOIN good USING (file_name)
