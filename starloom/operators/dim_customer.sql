-- uses: typed_staging
-- Customer dimension: one row per non-NULL record key, the smallest attribute tuple (NULLs first).
SELECT customer_id, first_name, last_name, age, email, country, postal_code, pet_type, pet_name, pet_breed
FROM (
    SELECT record_key AS customer_id, customer_first_name AS first_name, customer_last_name AS last_name,
           age_int AS age, customer_email AS email, customer_country AS country,
           customer_postal_code AS postal_code, customer_pet_type AS pet_type,
           customer_pet_name AS pet_name, customer_pet_breed AS pet_breed,
           row_number() OVER (PARTITION BY record_key ORDER BY
               customer_first_name NULLS FIRST, customer_last_name NULLS FIRST, age_int NULLS FIRST,
               customer_email NULLS FIRST, customer_country NULLS FIRST, customer_postal_code NULLS FIRST,
               customer_pet_type NULLS FIRST, customer_pet_name NULLS FIRST, customer_pet_breed NULLS FIRST) AS rn
    FROM typed_staging
    WHERE record_key IS NOT NULL
)
WHERE rn = 1
