-- One product per complete key in the relation "sales", which has the columns of keyed_sales.
SELECT product, unnest(min(struct_pack(pc_make, pc_model, storage_type, storage_capacity, ram))),
       min(pc_market_price) AS pc_market_price
FROM sales
WHERE list_count(product) = len(product)
GROUP BY product
