-- customer_id and person_id of every customer: the smallest id with the same email, or its own id without one.
WITH keyed AS (
    SELECT customer_id, nullif(lower(regexp_replace(email, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')), '') AS email_key
    FROM star_customer
)
SELECT customer_id, email_key,
       CASE WHEN email_key IS NULL THEN customer_id ELSE min(customer_id) OVER (PARTITION BY email_key) END AS person_id
FROM keyed
