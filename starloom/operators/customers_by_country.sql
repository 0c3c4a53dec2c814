-- uses: report_customers
SELECT country,
       count(*) AS customer_count,
       count(*)::DOUBLE / (SELECT count(*) FROM report_customers) AS share
FROM report_customers
GROUP BY country
