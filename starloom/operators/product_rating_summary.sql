-- uses: report_quality
SELECT product_name, category,
       avg(rating) AS avg_rating,
       CAST(sum(total_reviews) AS BIGINT) AS total_reviews,
       count(*) AS product_count
FROM report_quality
GROUP BY product_name, category
