-- uses: report_customers
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, full_name, country, total_spent, order_count
FROM report_customers
ORDER BY total_spent DESC NULLS LAST, customer_id
LIMIT 10
