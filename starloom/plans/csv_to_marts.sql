-- uses: staging, fact_sales, dim_customer, dim_seller, dim_product, dim_store, dim_supplier
-- Row counts of all 13 tables of the chain from export files to reports.
SELECT 'mock_data' AS table_name, count(*) AS row_count FROM staging
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_supplier', count(*) FROM dim_supplier
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
UNION ALL
SELECT 'report_products', count(*) FROM (
    SELECT DISTINCT p.name, p.category, p.rating, p.reviews
    FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id)
UNION ALL
SELECT 'report_customers', count(DISTINCT c.customer_id)
FROM fact_sales f JOIN dim_customer c ON c.customer_id = f.customer_id
UNION ALL
SELECT 'report_time', count(*) FROM (SELECT DISTINCT year(sale_date), month(sale_date) FROM fact_sales)
UNION ALL
SELECT 'report_stores', count(DISTINCT s.store_id)
FROM fact_sales f JOIN dim_store s ON s.store_id = f.store_id
UNION ALL
SELECT 'report_suppliers', count(DISTINCT s.supplier_id)
FROM fact_sales f JOIN dim_supplier s ON s.supplier_id = f.supplier_id
JOIN dim_product p ON p.product_id = f.product_id
UNION ALL
SELECT 'report_quality', count(DISTINCT p.product_id)
FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id
