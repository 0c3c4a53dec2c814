-- uses: typed_staging, checksums
-- The sales fact: one typed row per staging row.
SELECT t.record_key AS sale_id,
       t.customer_ref AS customer_id,
       t.seller_ref AS seller_id,
       t.product_ref AS product_id,
       st.checksum AS store_id,
       su.checksum AS supplier_id,
       t.sale_date_d AS sale_date,
       t.quantity_int AS quantity,
       t.total_price_d AS total_price
FROM typed_staging t
JOIN checksums st ON st.text = t.store_text
JOIN checksums su ON su.text = t.supplier_text
