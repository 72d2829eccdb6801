WITH silver AS (FROM cleaned_sales WHERE ship_date IS NOT NULL),
offers AS (
    SELECT sale_id, last(ship_date ORDER BY load_date_time, ship_date) AS offered
    FROM (${identified_facts})
    JOIN (${keyed_sales}) USING (customer, product, purchase_date, sale_price)
    GROUP BY sale_id
)
SELECT sale_id,
       coalesce(ship_date_id, strftime(offered, '%Y%m%d')::BIGINT) AS ship_date_id,
       fact_sales.ship_date_id IS NULL AND offered IS NOT NULL AS updated
FROM fact_sales LEFT JOIN offers USING (sale_id)
