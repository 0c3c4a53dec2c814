-- uses: typed_staging
-- Seller dimension: one row per non-NULL record key, the smallest attribute tuple (NULLs first).
SELECT seller_id, first_name, last_name, email, country, postal_code
FROM (
    SELECT record_key AS seller_id, seller_first_name AS first_name, seller_last_name AS last_name,
           seller_email AS email, seller_country AS country, seller_postal_code AS postal_code,
           row_number() OVER (PARTITION BY record_key ORDER BY
               seller_first_name NULLS FIRST, seller_last_name NULLS FIRST, seller_email NULLS FIRST,
               seller_country NULLS FIRST, seller_postal_code NULLS FIRST) AS rn
    FROM typed_staging
    WHERE record_key IS NOT NULL
)
WHERE rn = 1
