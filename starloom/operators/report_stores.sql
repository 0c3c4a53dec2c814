-- Revenue, mean sale and sales per store id.
SELECT st.store_id,
       st.name AS store_name,
       st.city,
       st.country,
       CAST(sum(s.total_price) AS DOUBLE) AS revenue,
       CASE WHEN count(s.total_price) > 0 THEN
           ((2 * CAST(sum(s.total_price) * 100 AS HUGEINT) + count(s.total_price))
            // (2 * count(s.total_price)))::DOUBLE / 100 END AS avg_check,
       count(*) AS order_count
FROM star_sale s
JOIN star_store st ON st.store_id = s.store_id
GROUP BY st.store_id, st.name, st.city, st.country
