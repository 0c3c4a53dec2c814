-- uses: report_stores
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, store_id) AS INTEGER) AS rank,
       store_id, store_name, city, country, revenue, order_count
FROM report_stores
ORDER BY revenue DESC NULLS LAST, store_id
LIMIT 5
