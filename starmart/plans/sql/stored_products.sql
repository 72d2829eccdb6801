-- For each folded key, the stored product with the least id.
FROM (
    SELECT [lower(rtrim(part, ' '))
            FOR part IN [pc_make, pc_model, storage_type, storage_capacity, ram]] AS product, *
    FROM dim_product
)
QUALIFY product_id = min(product_id) OVER (PARTITION BY product)
