-- uses: report_products, report_customers, report_time, report_stores, report_suppliers, report_quality
SELECT 'star_sale' AS source, CAST(sum(total_price) AS DOUBLE) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS sales
FROM star_sale
UNION ALL
SELECT 'report_products', CAST(sum(CAST(revenue AS DECIMAL(20,2))) AS DOUBLE), CAST(sum(total_sold) AS BIGINT), NULL
FROM report_products
UNION ALL
SELECT 'report_quality', NULL, CAST(sum(total_sold) AS BIGINT), NULL FROM report_quality
UNION ALL
SELECT 'report_customers', CAST(sum(CAST(total_spent AS DECIMAL(20,2))) AS DOUBLE), NULL, CAST(sum(order_count) AS BIGINT)
FROM report_customers
UNION ALL
SELECT 'report_time', CAST(sum(CAST(total_revenue AS DECIMAL(20,2))) AS DOUBLE), NULL, CAST(sum(order_count) AS BIGINT)
FROM report_time
UNION ALL
SELECT 'report_stores', CAST(sum(CAST(revenue AS DECIMAL(20,2))) AS DOUBLE), NULL, CAST(sum(order_count) AS BIGINT)
FROM report_stores
UNION ALL
SELECT 'report_suppliers', CAST(sum(CAST(revenue AS DECIMAL(20,2))) AS DOUBLE), NULL, CAST(sum(order_count) AS BIGINT)
FROM report_suppliers
