-- uses: report_products, report_customers, report_time, report_stores, report_suppliers, report_quality
-- Every value of the six reports as a keyed record.
SELECT record_key, entry.field AS field, entry.value AS value FROM (
SELECT 'report_products' || ':' || coalesce(replace(replace(product_name, '\', '\\'), ':', '\:'), '\N') || ':' || coalesce(replace(replace(category, '\', '\\'), ':', '\:'), '\N') || ':' || coalesce(CAST(CAST(avg_rating AS DECIMAL(20, 1)) AS VARCHAR), '\N') || ':' || coalesce(CAST(total_reviews AS VARCHAR), '\N') AS record_key,
    unnest([
        {'field': 'product_name', 'value': product_name},
        {'field': 'category', 'value': category},
        {'field': 'total_sold', 'value': CAST(total_sold AS VARCHAR)},
        {'field': 'revenue', 'value': CAST(CAST(revenue AS DECIMAL(20, 2)) AS VARCHAR)},
        {'field': 'avg_rating', 'value': CAST(CAST(avg_rating AS DECIMAL(20, 1)) AS VARCHAR)},
        {'field': 'total_reviews', 'value': CAST(total_reviews AS VARCHAR)}
    ]) AS entry
FROM report_products
UNION ALL
SELECT 'report_customers' || ':' || coalesce(CAST(customer_id AS VARCHAR), '\N') AS record_key,
    unnest([
        {'field': 'customer_id', 'value': CAST(customer_id AS VARCHAR)},
        {'field': 'full_name', 'value': full_name},
        {'field': 'country', 'value': country},
        {'field': 'total_spent', 'value': CAST(CAST(total_spent AS DECIMAL(20, 2)) AS VARCHAR)},
        {'field': 'avg_check', 'value': CAST(CAST(avg_check AS DECIMAL(20, 2)) AS VARCHAR)},
        {'field': 'order_count', 'value': CAST(order_count AS VARCHAR)}
    ]) AS entry
FROM report_customers
UNION ALL
SELECT 'report_time' || ':' || coalesce(CAST(year AS VARCHAR), '\N') || ':' || coalesce(CAST(month AS VARCHAR), '\N') AS record_key,
    unnest([
        {'field': 'year', 'value': CAST(year AS VARCHAR)},
        {'field': 'month', 'value': CAST(month AS VARCHAR)},
        {'field': 'total_revenue', 'value': CAST(CAST(total_revenue AS DECIMAL(20, 2)) AS VARCHAR)},
        {'field': 'avg_order', 'value': CAST(CAST(avg_order AS DECIMAL(20, 2)) AS VARCHAR)},
        {'field': 'order_count', 'value': CAST(order_count AS VARCHAR)}
    ]) AS entry
FROM report_time
UNION ALL
SELECT 'report_stores' || ':' || coalesce(CAST(store_id AS VARCHAR), '\N') AS record_key,
    unnest([
        {'field': 'store_id', 'value': CAST(store_id AS VARCHAR)},
        {'field': 'store_name', 'value': store_name},
        {'field': 'city', 'value': city},
        {'field': 'country', 'value': country},
        {'field': 'revenue', 'value': CAST(CAST(revenue AS DECIMAL(20, 2)) AS VARCHAR)},
        {'field': 'avg_check', 'value': CAST(CAST(avg_check AS DECIMAL(20, 2)) AS VARCHAR)},
        {'field': 'order_count', 'value': CAST(order_count AS VARCHAR)}
    ]) AS entry
FROM report_stores
UNION ALL
SELECT 'report_suppliers' || ':' || coalesce(CAST(supplier_id AS VARCHAR), '\N') AS record_key,
    unnest([
        {'field': 'supplier_id', 'value': CAST(supplier_id AS VARCHAR)},
        {'field': 'supplier_name', 'value': supplier_name},
        {'field': 'country', 'value': country},
        {'field': 'revenue', 'value': CAST(CAST(revenue AS DECIMAL(20, 2)) AS VARCHAR)},
        {'field': 'avg_product_price', 'value': CAST(CAST(avg_product_price AS DECIMAL(20, 2)) AS VARCHAR)},
        {'field': 'order_count', 'value': CAST(order_count AS VARCHAR)}
    ]) AS entry
FROM report_suppliers
UNION ALL
SELECT 'report_quality' || ':' || coalesce(CAST(product_id AS VARCHAR), '\N') AS record_key,
    unnest([
        {'field': 'product_id', 'value': CAST(product_id AS VARCHAR)},
        {'field': 'product_name', 'value': product_name},
        {'field': 'category', 'value': category},
        {'field': 'rating', 'value': CAST(CAST(rating AS DECIMAL(20, 1)) AS VARCHAR)},
        {'field': 'total_reviews', 'value': CAST(total_reviews AS VARCHAR)},
        {'field': 'total_sold', 'value': CAST(total_sold AS VARCHAR)}
    ]) AS entry
FROM report_quality
) WHERE entry.value IS NOT NULL
