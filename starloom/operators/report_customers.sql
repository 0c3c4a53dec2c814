-- Spend, mean sale (half up to cents, computed in integer cents) and sales per customer id.
SELECT c.customer_id,
       concat_ws(' ', c.first_name, c.last_name) AS full_name,
       c.country,
       CAST(sum(s.total_price) AS DOUBLE) AS total_spent,
       CASE WHEN count(s.total_price) > 0 THEN
           ((2 * CAST(sum(s.total_price) * 100 AS HUGEINT) + count(s.total_price))
            // (2 * count(s.total_price)))::DOUBLE / 100 END AS avg_check,
       count(*) AS order_count
FROM star_sale s
JOIN star_customer c ON c.customer_id = s.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name, c.country
