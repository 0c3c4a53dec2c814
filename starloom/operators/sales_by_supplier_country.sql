-- uses: report_suppliers
SELECT country,
       CAST(sum(CAST(revenue AS DECIMAL(20,2))) AS DOUBLE) AS revenue,
       CAST(sum(order_count) AS BIGINT) AS order_count,
       count(*) AS supplier_count
FROM report_suppliers
GROUP BY country
