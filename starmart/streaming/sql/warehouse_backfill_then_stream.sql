WITH sheets AS (
    SELECT *, 2 * row_number() OVER (ORDER BY file_name) <= count(*) OVER () + 1 AS backfilled
    FROM (${csv_ingest_audit})
),
bronze AS (${stream_csv_ingest}),
silver AS (FROM (${typed_sales}) JOIN (SELECT file_name, backfilled FROM sheets) USING (file_name)),
sales AS (
    FROM (${keyed_sales})
    WHERE is_complete
    QUALIFY NOT backfilled OR count(DISTINCT details) OVER (PARTITION BY backfilled, customer) = 1
)
SELECT * EXCLUDE (later)
FROM (VALUES ('backfill', false), ('stream', true), ('rerun', true)) stages(stage, later),
     (SELECT coalesce(sum(malformed_lines), 0)::BIGINT AS malformed_lines,
             coalesce(sum(loaded_rows), 0)::BIGINT AS bronze_rows
      FROM sheets WHERE backfilled OR later),
     (SELECT count(*) AS silver_rows FROM silver WHERE backfilled OR later),
     (SELECT count(DISTINCT location) AS locations, count(DISTINCT customer) AS customers,
             count(DISTINCT product) AS products, count(DISTINCT employee) AS employees,
             count(purchase_date) AS fact_rows,
             count(purchase_date) FILTER (ship_date IS NULL) AS unshipped,
             coalesce(sum(sale_price) FILTER (purchase_date IS NOT NULL), 0) AS total_revenue
      FROM sales WHERE backfilled OR later)
