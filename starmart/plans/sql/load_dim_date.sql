SELECT strftime(full_date, '%Y%m%d')::BIGINT AS date_id,
       full_date,
       day(full_date)::TINYINT AS day_of_month,
       month(full_date)::TINYINT AS month_number,
       monthname(full_date) AS month_name,
       quarter(full_date)::TINYINT AS quarter_number,
       year(full_date)::SMALLINT AS year_number,
       dayname(full_date) AS weekday_name
FROM (
    SELECT unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS full_date
    FROM (${date_bounds})
)
