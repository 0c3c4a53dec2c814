-- uses: typed_staging, checksums
-- Supplier dimension: one row per checksum key, the smallest seven-value tuple (NULLs first).
SELECT supplier_id, name, contact, email, phone, address, city, country
FROM (
    SELECT c.checksum AS supplier_id, supplier_name AS name, supplier_contact AS contact,
           supplier_email AS email, supplier_phone AS phone, supplier_address AS address,
           supplier_city AS city, supplier_country AS country,
           row_number() OVER (PARTITION BY c.checksum ORDER BY
               supplier_name NULLS FIRST, supplier_contact NULLS FIRST, supplier_email NULLS FIRST,
               supplier_phone NULLS FIRST, supplier_address NULLS FIRST, supplier_city NULLS FIRST,
               supplier_country NULLS FIRST) AS rn
    FROM (SELECT DISTINCT supplier_text, supplier_name, supplier_contact, supplier_email, supplier_phone,
                          supplier_address, supplier_city, supplier_country FROM typed_staging) s
    JOIN checksums c ON c.text = s.supplier_text
)
WHERE rn = 1
