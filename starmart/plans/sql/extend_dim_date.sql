SELECT *, false AS is_new FROM dim_date
UNION ALL
SELECT *, true FROM (${load_dim_date}) ANTI JOIN dim_date USING (full_date)
