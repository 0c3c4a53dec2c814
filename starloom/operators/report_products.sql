-- Units and revenue per product name, category, rating and review count.
SELECT p.name AS product_name,
       p.category,
       CAST(sum(s.quantity) AS BIGINT) AS total_sold,
       CAST(sum(s.total_price) AS DOUBLE) AS revenue,
       CAST(p.rating AS DOUBLE) AS avg_rating,
       CAST(p.reviews AS BIGINT) AS total_reviews
FROM star_sale s
JOIN star_product p ON p.product_id = s.product_id
GROUP BY p.name, p.category, p.rating, p.reviews
