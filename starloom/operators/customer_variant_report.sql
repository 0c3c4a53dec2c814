-- People under several customer ids: normalised name and email shared by two or more ids.
WITH people AS (
    SELECT customer_id,
           lower(regexp_replace(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS first_name,
           lower(regexp_replace(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS last_name,
           lower(regexp_replace(regexp_replace(email, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS email
    FROM star_customer
),
sales AS (
    SELECT customer_id, count(*) AS n FROM star_sale WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT p.first_name, p.last_name, p.email,
       count(*) AS variant_count,
       min(p.customer_id) AS min_customer_id,
       max(p.customer_id) AS max_customer_id,
       CAST(coalesce(sum(s.n), 0) AS BIGINT) AS sale_count
FROM people p
LEFT JOIN sales s ON s.customer_id = p.customer_id
GROUP BY p.first_name, p.last_name, p.email
HAVING count(*) >= 2
