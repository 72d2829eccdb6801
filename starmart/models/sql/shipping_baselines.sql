-- Each sale's outcomes, and their training means for its priority and channel.
SELECT sale_id, held_out, actual_days, shipped,
       coalesce(avg(actual_days) FILTER (NOT held_out) OVER service,
                avg(actual_days) FILTER (NOT held_out) OVER ()) AS baseline_days,
       coalesce(avg(shipped::INT) FILTER (NOT held_out) OVER service,
                avg(shipped::INT) FILTER (NOT held_out) OVER ()) AS baseline_probability
FROM (
    SELECT *,
           max(purchase_date) OVER () - purchase_date < 180 AS held_out,
           (ship_date - purchase_date)::INT AS actual_days,
           ship_date_id IS NOT NULL AS shipped
    FROM (${dated_facts})
)
WINDOW service AS (PARTITION BY lower(rtrim(priority, ' ')), lower(rtrim(channel, ' ')))
