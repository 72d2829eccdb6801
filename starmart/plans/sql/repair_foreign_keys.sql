WITH restored AS (
    SELECT date_id
    FROM (SELECT DISTINCT unnest([purchase_date_id, ship_date_id]) AS date_id FROM fact_sales),
         (SELECT try_strptime(lpad(date_id::VARCHAR, 8, '0'), '%Y%m%d')::DATE AS day)
    WHERE date_id BETWEEN 10101 AND 99991231
      AND day IS NOT NULL AND day NOT IN (SELECT full_date FROM dim_date)
    UNION SELECT date_id FROM dim_date
),
earlier AS (${fact_keys}),
later AS (WITH dim_date AS (FROM restored) FROM (${fact_keys}))
SELECT sale_id, later.sale_price,
       CASE WHEN later.broken_keys <> '' THEN 'quarantined'
            WHEN earlier.broken_keys <> '' THEN 'repaired'
            ELSE 'intact' END AS outcome,
       nullif(later.broken_keys, '') AS broken_keys
FROM earlier JOIN later USING (sale_id)
