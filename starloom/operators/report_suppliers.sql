-- Revenue, mean list price over sales and sales per supplier id.
SELECT su.supplier_id,
       su.name AS supplier_name,
       su.country,
       CAST(sum(s.total_price) AS DOUBLE) AS revenue,
       CASE WHEN count(p.price) > 0 THEN
           ((2 * CAST(sum(p.price) * 100 AS HUGEINT) + count(p.price))
            // (2 * count(p.price)))::DOUBLE / 100 END AS avg_product_price,
       count(*) AS order_count
FROM star_sale s
JOIN star_supplier su ON su.supplier_id = s.supplier_id
JOIN star_product p ON p.product_id = s.product_id
GROUP BY su.supplier_id, su.name, su.country
