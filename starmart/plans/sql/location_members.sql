-- One location per complete key in the relation "sales", which has the columns of keyed_sales.
SELECT location, unnest(min(struct_pack(continent, country_or_state, province_or_city, shop_name))),
       min(shop_age) AS shop_age
FROM sales
WHERE list_count(location) = len(location)
GROUP BY location
