-- uses: report_stores
SELECT 'city' AS level, country, city,
       CAST(sum(CAST(revenue AS DECIMAL(20,2))) AS DOUBLE) AS revenue,
       CAST(sum(order_count) AS BIGINT) AS order_count,
       count(*) AS store_count
FROM report_stores
GROUP BY country, city
UNION ALL
SELECT 'country', country, CAST(NULL AS VARCHAR),
       CAST(sum(CAST(revenue AS DECIMAL(20,2))) AS DOUBLE),
       CAST(sum(order_count) AS BIGINT),
       count(*)
FROM report_stores
GROUP BY country
