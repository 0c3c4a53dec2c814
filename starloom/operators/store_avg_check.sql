-- uses: report_stores
SELECT store_id, store_name, avg_check, order_count FROM report_stores
