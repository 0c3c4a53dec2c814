-- uses: typed_staging, checksums
-- Store dimension: one row per checksum key, the smallest seven-value tuple (NULLs first).
SELECT store_id, name, location, city, state, country, phone, email
FROM (
    SELECT c.checksum AS store_id, store_name AS name, store_location AS location, store_city AS city,
           store_state AS state, store_country AS country, store_phone AS phone, store_email AS email,
           row_number() OVER (PARTITION BY c.checksum ORDER BY
               store_name NULLS FIRST, store_location NULLS FIRST, store_city NULLS FIRST,
               store_state NULLS FIRST, store_country NULLS FIRST, store_phone NULLS FIRST,
               store_email NULLS FIRST) AS rn
    FROM (SELECT DISTINCT store_text, store_name, store_location, store_city, store_state, store_country,
                          store_phone, store_email FROM typed_staging) s
    JOIN checksums c ON c.text = s.store_text
)
WHERE rn = 1
