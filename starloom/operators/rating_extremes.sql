-- uses: report_quality
(SELECT 'highest' AS extreme,
        CAST(row_number() OVER (ORDER BY rating DESC, product_id) AS INTEGER) AS rank,
        product_id, product_name, category, rating, total_sold
 FROM report_quality WHERE rating IS NOT NULL
 ORDER BY rating DESC, product_id LIMIT 10)
UNION ALL
(SELECT 'lowest',
        CAST(row_number() OVER (ORDER BY rating, product_id) AS INTEGER),
        product_id, product_name, category, rating, total_sold
 FROM report_quality WHERE rating IS NOT NULL
 ORDER BY rating, product_id LIMIT 10)
