-- uses: typed_staging, checksums
-- Normal forms of suppliers (trimmed, single-spaced, lower-case) shared by several checksum keys.
WITH k AS (
    SELECT c.checksum AS supplier_id,
           lower(regexp_replace(regexp_replace(supplier_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS n1,
           lower(regexp_replace(regexp_replace(supplier_contact, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS n2,
           lower(regexp_replace(regexp_replace(supplier_email, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS n3,
           lower(regexp_replace(regexp_replace(supplier_phone, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS n4,
           lower(regexp_replace(regexp_replace(supplier_address, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS n5,
           lower(regexp_replace(regexp_replace(supplier_city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS n6,
           lower(regexp_replace(regexp_replace(supplier_country, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS n7
    FROM typed_staging t
    JOIN checksums c ON c.text = t.supplier_text
)
SELECT n1 AS supplier_name,
       count(DISTINCT supplier_id) AS variant_count,
       list_sort(list(DISTINCT supplier_id)) AS supplier_ids,
       count(*) AS sale_count
FROM k
GROUP BY n1, n2, n3, n4, n5, n6, n7
HAVING count(DISTINCT supplier_id) >= 2
