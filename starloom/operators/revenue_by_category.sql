-- uses: report_products
SELECT category,
       CAST(sum(CAST(revenue AS DECIMAL(20,2))) AS DOUBLE) AS revenue,
       CAST(sum(total_sold) AS BIGINT) AS units
FROM report_products
GROUP BY category
