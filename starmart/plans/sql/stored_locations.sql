-- For each folded key, the stored location with the least id.
FROM (
    SELECT [lower(rtrim(part, ' '))
            FOR part IN [continent, country_or_state, province_or_city, shop_name]] AS location, *
    FROM dim_location
)
QUALIFY location_id = min(location_id) OVER (PARTITION BY location)
