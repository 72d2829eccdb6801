SELECT location_id, lower(rtrim(COLUMNS(* EXCLUDE (location_id, shop_age)), ' ')), shop_age
FROM dim_location
