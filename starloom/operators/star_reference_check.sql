-- Sales whose non-NULL key has no row in its dimension.
SELECT sale_id, 'customer_id' AS column_name, customer_id AS key_value FROM star_sale s
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM star_customer d WHERE d.customer_id = s.customer_id)
UNION ALL
SELECT sale_id, 'seller_id', seller_id FROM star_sale s
WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM star_seller d WHERE d.seller_id = s.seller_id)
UNION ALL
SELECT sale_id, 'product_id', product_id FROM star_sale s
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM star_product d WHERE d.product_id = s.product_id)
UNION ALL
SELECT sale_id, 'store_id', store_id FROM star_sale s
WHERE store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM star_store d WHERE d.store_id = s.store_id)
UNION ALL
SELECT sale_id, 'supplier_id', supplier_id FROM star_sale s
WHERE supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM star_supplier d WHERE d.supplier_id = s.supplier_id)
