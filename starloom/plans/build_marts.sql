-- uses: report_products, report_customers, report_time, report_stores, report_suppliers, report_quality
-- Row counts of the six reports of the stored star.
SELECT 'report_products' AS mart_name, count(*) AS row_count FROM report_products
UNION ALL SELECT 'report_customers', count(*) FROM report_customers
UNION ALL SELECT 'report_time', count(*) FROM report_time
UNION ALL SELECT 'report_stores', count(*) FROM report_stores
UNION ALL SELECT 'report_suppliers', count(*) FROM report_suppliers
UNION ALL SELECT 'report_quality', count(*) FROM report_quality
