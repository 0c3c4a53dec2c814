-- uses: report_quality
SELECT CAST(row_number() OVER (ORDER BY total_reviews DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, product_name, category, total_reviews, rating
FROM report_quality
ORDER BY total_reviews DESC NULLS LAST, product_id
LIMIT 10
