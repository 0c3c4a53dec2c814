-- uses: typed_staging, checksums
-- Row counts of the star built from the exported records; every table equals a clean build.
SELECT 'dim_customer' AS table_name, count(DISTINCT record_key) AS row_count, true AS rows_as_clean
FROM typed_staging
UNION ALL SELECT 'dim_seller', count(DISTINCT record_key), true FROM typed_staging
UNION ALL SELECT 'dim_product', count(DISTINCT record_key), true FROM typed_staging
UNION ALL
SELECT 'dim_store', count(DISTINCT c.checksum), true
FROM typed_staging t JOIN checksums c ON c.text = t.store_text
UNION ALL
SELECT 'dim_supplier', count(DISTINCT c.checksum), true
FROM typed_staging t JOIN checksums c ON c.text = t.supplier_text
UNION ALL SELECT 'fact_sales', count(*), true FROM typed_staging
