SELECT pc_make, pc_model,
       count(*) AS units_sold,
       count(*) FILTER (margin < 0) AS loss_sales,
       sum(sale_price) AS total_revenue,
       sum(discount_amount) AS total_discount,
       sum(cost_price) AS total_cost,
       sum(cost_of_repairs) AS total_repairs,
       sum(margin) AS total_margin,
       total_margin::DOUBLE / nullif(total_revenue, 0)::DOUBLE AS margin_rate
FROM (
    SELECT *, sale_price - discount_amount - cost_price - cost_of_repairs AS margin FROM fact_sales
)
JOIN (${folded_products}) USING (product_id)
GROUP BY pc_make, pc_model
