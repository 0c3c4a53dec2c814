-- uses: report_time
WITH d AS (SELECT * FROM report_time WHERE year IS NOT NULL AND month IS NOT NULL),
     fewest AS (SELECT year, month, order_count FROM d ORDER BY order_count, year, month LIMIT 1),
     most AS (SELECT year, month, order_count FROM d ORDER BY order_count DESC, year, month LIMIT 1)
SELECT (SELECT CAST(sum(CAST(total_revenue AS DECIMAL(20,2))) AS DOUBLE) FROM report_time) AS total_revenue,
       (SELECT count(*) FROM d) AS month_count,
       (SELECT year FROM fewest) AS fewest_year,
       (SELECT month FROM fewest) AS fewest_month,
       (SELECT order_count FROM fewest) AS fewest_orders,
       (SELECT year FROM most) AS most_year,
       (SELECT month FROM most) AS most_month,
       (SELECT order_count FROM most) AS most_orders
