-- uses: report_products, report_customers, report_time, report_stores, report_suppliers, report_quality
SELECT 'star_sale' AS table_name, count(*) AS row_count FROM star_sale
UNION ALL SELECT 'star_customer', count(*) FROM star_customer
UNION ALL SELECT 'star_seller', count(*) FROM star_seller
UNION ALL SELECT 'star_product', count(*) FROM star_product
UNION ALL SELECT 'star_store', count(*) FROM star_store
UNION ALL SELECT 'star_supplier', count(*) FROM star_supplier
UNION ALL SELECT 'report_products', count(*) FROM report_products
UNION ALL SELECT 'report_customers', count(*) FROM report_customers
UNION ALL SELECT 'report_time', count(*) FROM report_time
UNION ALL SELECT 'report_stores', count(*) FROM report_stores
UNION ALL SELECT 'report_suppliers', count(*) FROM report_suppliers
UNION ALL SELECT 'report_quality', count(*) FROM report_quality
