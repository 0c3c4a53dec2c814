-- Repeated or NULL primary keys in the stored star tables.
SELECT 'star_sale' AS table_name, sale_id AS key_value, count(*) AS row_count FROM star_sale
GROUP BY sale_id HAVING sale_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'star_customer', customer_id, count(*) FROM star_customer
GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'star_seller', seller_id, count(*) FROM star_seller
GROUP BY seller_id HAVING seller_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'star_product', product_id, count(*) FROM star_product
GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'star_store', store_id, count(*) FROM star_store
GROUP BY store_id HAVING store_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'star_supplier', supplier_id, count(*) FROM star_supplier
GROUP BY supplier_id HAVING supplier_id IS NULL OR count(*) > 1
