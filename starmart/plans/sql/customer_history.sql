WITH sightings AS (
    SELECT lower(rtrim(customer_contact_number, ' ')) AS number, customer_id, load_date_time,
           [lower(rtrim(part, ' '))
            FOR part IN [customer_name, customer_surname, customer_email_address]] AS details
    FROM (FROM dim_customer UNION ALL BY NAME FROM cleaned_sales)
    WHERE customer_contact_number || customer_name || customer_surname IS NOT NULL
),
accepted AS (
    SELECT number, load_date_time AS valid_from, first(details ORDER BY customer_id) AS details
    FROM sightings
    GROUP BY ALL
    HAVING valid_from IS NULL OR count(DISTINCT details) = 1
),
changes AS (
    FROM accepted
    QUALIFY details IS DISTINCT FROM
        lag(details) OVER (PARTITION BY number ORDER BY valid_from NULLS FIRST)
)
SELECT number AS customer_contact_number, (row_number() OVER versions)::INT AS version_number,
       details[1] AS customer_name, details[2] AS customer_surname,
       details[3] AS customer_email_address, valid_from, lead(valid_from) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY number ORDER BY valid_from NULLS FIRST)
