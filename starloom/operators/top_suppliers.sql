-- uses: report_suppliers
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, supplier_id) AS INTEGER) AS rank,
       supplier_id, supplier_name, country, revenue, order_count
FROM report_suppliers
ORDER BY revenue DESC NULLS LAST, supplier_id
LIMIT 5
