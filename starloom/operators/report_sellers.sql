-- Revenue, mean sale and sales per seller id.
SELECT se.seller_id,
       concat_ws(' ', se.first_name, se.last_name) AS full_name,
       se.country,
       CAST(sum(s.total_price) AS DOUBLE) AS revenue,
       CASE WHEN count(s.total_price) > 0 THEN
           ((2 * CAST(sum(s.total_price) * 100 AS HUGEINT) + count(s.total_price))
            // (2 * count(s.total_price)))::DOUBLE / 100 END AS avg_check,
       count(*) AS order_count
FROM star_sale s
JOIN star_seller se ON se.seller_id = s.seller_id
GROUP BY se.seller_id, se.first_name, se.last_name, se.country
