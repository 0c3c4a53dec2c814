-- uses: typed_staging, checksums
-- Normal forms of stores (trimmed, single-spaced, lower-case) shared by several checksum keys.
WITH k AS (
    SELECT c.checksum AS store_id,
           lower(regexp_replace(regexp_replace(store_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS n1,
           lower(regexp_replace(regexp_replace(store_location, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS n2,
           lower(regexp_replace(regexp_replace(store_city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS n3,
           lower(regexp_replace(regexp_replace(store_state, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS n4,
           lower(regexp_replace(regexp_replace(store_country, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS n5,
           lower(regexp_replace(regexp_replace(store_phone, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS n6,
           lower(regexp_replace(regexp_replace(store_email, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS n7
    FROM typed_staging t
    JOIN checksums c ON c.text = t.store_text
)
SELECT n1 AS store_name,
       count(DISTINCT store_id) AS variant_count,
       list_sort(list(DISTINCT store_id)) AS store_ids,
       count(*) AS sale_count
FROM k
GROUP BY n1, n2, n3, n4, n5, n6, n7
HAVING count(DISTINCT store_id) >= 2
