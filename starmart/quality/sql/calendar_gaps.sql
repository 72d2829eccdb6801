SELECT full_date + 1 AS gap_start,
       lead(full_date) OVER (ORDER BY full_date) - 1 AS gap_end,
       (gap_end - full_date)::INT AS missing_days
FROM dim_date
QUALIFY missing_days > 0
