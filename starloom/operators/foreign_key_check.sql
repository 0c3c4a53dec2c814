-- uses: typed_staging
-- Customer, seller and product references that name no staging record key.
WITH refs AS (
    SELECT record_key AS sale_id, 'customer_id' AS column_name, customer_ref AS key_value FROM typed_staging
    UNION ALL
    SELECT record_key, 'seller_id', seller_ref FROM typed_staging
    UNION ALL
    SELECT record_key, 'product_id', product_ref FROM typed_staging
)
SELECT sale_id, column_name, key_value
FROM refs r
WHERE key_value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM typed_staging t WHERE t.record_key = r.key_value)
