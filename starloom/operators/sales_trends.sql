-- uses: report_time
SELECT 'month' AS level, year, month, total_revenue, order_count
FROM report_time
UNION ALL
SELECT 'year', year, CAST(NULL AS INTEGER),
       CAST(sum(CAST(total_revenue AS DECIMAL(20,2))) AS DOUBLE),
       CAST(sum(order_count) AS BIGINT)
FROM report_time
GROUP BY year
