-- uses: person_ids
-- Pairs of product names with two common buyers or more, from all pairs of every buyer.
WITH bought AS (
    SELECT DISTINCT person_id, name
    FROM star_sale JOIN person_ids USING (customer_id) JOIN star_product USING (product_id)
    WHERE name IS NOT NULL
), buyers AS (
    SELECT name, count(*) AS n FROM bought GROUP BY name
), pairs AS (
    SELECT a.name AS product_name, b.name AS other_name, count(*) AS buyer_count
    FROM bought a JOIN bought b ON a.person_id = b.person_id AND a.name <> b.name
    GROUP BY a.name, b.name HAVING count(*) > 1
)
SELECT product_name, other_name, buyer_count, buyer_count / x.n AS confidence,
       (buyer_count / x.n) / (y.n / (SELECT count(DISTINCT person_id) FROM bought)) AS lift
FROM pairs JOIN buyers x ON x.name = product_name JOIN buyers y ON y.name = other_name
