-- uses: report_time
SELECT year, month, avg_order, order_count FROM report_time
