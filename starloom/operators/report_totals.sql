-- uses: report_products, report_customers, report_time, report_stores, report_suppliers, report_quality
SELECT 'report_products' AS mart_name, count(*) AS row_count,
       CAST(sum(CAST(revenue AS DECIMAL(20, 2))) AS DOUBLE) AS revenue,
       CAST(sum(total_sold) AS BIGINT) AS units, CAST(NULL AS BIGINT) AS sales
FROM report_products
UNION ALL
SELECT 'report_customers', count(*), CAST(sum(CAST(total_spent AS DECIMAL(20, 2))) AS DOUBLE), NULL, CAST(sum(order_count) AS BIGINT)
FROM report_customers
UNION ALL
SELECT 'report_time', count(*), CAST(sum(CAST(total_revenue AS DECIMAL(20, 2))) AS DOUBLE), NULL, CAST(sum(order_count) AS BIGINT)
FROM report_time
UNION ALL
SELECT 'report_stores', count(*), CAST(sum(CAST(revenue AS DECIMAL(20, 2))) AS DOUBLE), NULL, CAST(sum(order_count) AS BIGINT)
FROM report_stores
UNION ALL
SELECT 'report_suppliers', count(*), CAST(sum(CAST(revenue AS DECIMAL(20, 2))) AS DOUBLE), NULL, CAST(sum(order_count) AS BIGINT)
FROM report_suppliers
UNION ALL
SELECT 'report_quality', count(*), NULL, CAST(sum(total_sold) AS BIGINT), NULL
FROM report_quality
