-- uses: typed_staging, checksums
-- Repeated or NULL sale record keys, and checksum keys shared by distinct seven-value tuples.
SELECT 'fact_sales' AS table_name, record_key AS key_value, count(*) AS row_count
FROM typed_staging
GROUP BY record_key
HAVING record_key IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_store', c.checksum, count(*)
FROM (SELECT DISTINCT store_text, store_name, store_location, store_city, store_state, store_country,
                      store_phone, store_email FROM typed_staging) s
JOIN checksums c ON c.text = s.store_text
GROUP BY c.checksum
HAVING count(*) > 1
UNION ALL
SELECT 'dim_supplier', c.checksum, count(*)
FROM (SELECT DISTINCT supplier_text, supplier_name, supplier_contact, supplier_email, supplier_phone,
                      supplier_address, supplier_city, supplier_country FROM typed_staging) s
JOIN checksums c ON c.text = s.supplier_text
GROUP BY c.checksum
HAVING count(*) > 1
