WITH RECURSIVE contacts AS (
    SELECT customer_contact_number AS number, customer_email_address AS email
    FROM ((${folded_customers}) UNION ALL BY NAME (${folded_silver}))
    WHERE regexp_matches(customer_contact_number, '[0-9]')
    GROUP BY ALL
),
spokes AS (
    SELECT number, min(number) OVER (PARTITION BY email) AS hub
    FROM contacts
    WHERE email LIKE '%@%'
),
links(here, there) AS (SELECT number, hub FROM spokes UNION SELECT hub, number FROM spokes),
reached(origin, number) AS (
    SELECT number, number FROM contacts
    WHERE number NOT IN (SELECT number FROM spokes WHERE hub < number)
    UNION
    SELECT origin, there FROM reached JOIN links ON here = number AND there > origin
)
SELECT number AS customer_contact_number,
       min(origin) AS group_number,
       count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY number
