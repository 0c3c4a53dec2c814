-- uses: report_suppliers
SELECT supplier_id, supplier_name, avg_product_price, order_count FROM report_suppliers
