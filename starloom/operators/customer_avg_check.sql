-- uses: report_customers
SELECT customer_id, full_name, avg_check, order_count FROM report_customers
