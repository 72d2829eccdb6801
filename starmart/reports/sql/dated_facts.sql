-- The facts whose purchase day is in the calendar, with that day's columns and both dates.
SELECT fact_sales.*, purchase.*, purchase.full_date AS purchase_date, ship.full_date AS ship_date
FROM fact_sales
JOIN dim_date AS purchase ON purchase.date_id = purchase_date_id
LEFT JOIN dim_date AS ship ON ship.date_id = ship_date_id
