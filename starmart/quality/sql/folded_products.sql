SELECT product_id, lower(rtrim(COLUMNS(* EXCLUDE (product_id, pc_market_price)), ' ')),
       pc_market_price
FROM dim_product
