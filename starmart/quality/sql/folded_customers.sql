SELECT customer_id, lower(rtrim(COLUMNS(* EXCLUDE (customer_id)), ' '))
FROM dim_customer
