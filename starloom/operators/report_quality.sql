-- Rating, review count and units sold per sold product id.
SELECT p.product_id,
       p.name AS product_name,
       p.category,
       CAST(p.rating AS DOUBLE) AS rating,
       CAST(p.reviews AS BIGINT) AS total_reviews,
       CAST(sum(s.quantity) AS BIGINT) AS total_sold
FROM star_sale s
JOIN star_product p ON p.product_id = s.product_id
GROUP BY p.product_id, p.name, p.category, p.rating, p.reviews
