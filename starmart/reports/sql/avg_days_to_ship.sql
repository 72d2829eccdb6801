SELECT (sum(ship_date - purchase_date) // nullif(count(ship_date), 0))::INT AS avg_days_to_ship
FROM (${dated_facts})
