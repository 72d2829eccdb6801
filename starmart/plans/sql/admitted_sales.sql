-- The rows of the relation "silver" that a full refresh uses.
SELECT *
FROM (${keyed_sales})
WHERE is_complete
QUALIFY count(DISTINCT details) OVER (PARTITION BY customer) = 1
