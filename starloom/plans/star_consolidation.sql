-- uses: person_ids
-- Every sale with its references replaced by the smallest id of the same entity.
WITH sellers AS (
    SELECT seller_id, CASE WHEN email_key IS NULL THEN seller_id ELSE min(seller_id) OVER (PARTITION BY email_key) END AS entity_id
    FROM (SELECT seller_id, nullif(lower(regexp_replace(email, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')), '') AS email_key FROM star_seller)
), products AS (
    SELECT product_id, min(product_id) OVER (PARTITION BY
               lower(regexp_replace(regexp_replace(name, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g')),
               lower(regexp_replace(regexp_replace(category, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g')),
               lower(regexp_replace(regexp_replace(pet_category, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g')),
               lower(regexp_replace(regexp_replace(color, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g')),
               lower(regexp_replace(regexp_replace(size, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g')),
               lower(regexp_replace(regexp_replace(brand, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g')),
               lower(regexp_replace(regexp_replace(material, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g'))) AS entity_id
    FROM star_product
), stores AS (
    SELECT store_id, min(store_id) OVER (PARTITION BY
               lower(regexp_replace(regexp_replace(name, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g')),
               lower(regexp_replace(regexp_replace(location, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g')),
               lower(regexp_replace(regexp_replace(city, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g')),
               lower(regexp_replace(regexp_replace(state, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g')),
               lower(regexp_replace(regexp_replace(country, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g')),
               lower(regexp_replace(regexp_replace(phone, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g')),
               lower(regexp_replace(regexp_replace(email, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g'))) AS entity_id
    FROM star_store
), suppliers AS (
    SELECT supplier_id, min(supplier_id) OVER (PARTITION BY
               lower(regexp_replace(regexp_replace(name, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g')),
               lower(regexp_replace(regexp_replace(contact, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g')),
               lower(regexp_replace(regexp_replace(email, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g')),
               lower(regexp_replace(regexp_replace(phone, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g')),
               lower(regexp_replace(regexp_replace(address, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g')),
               lower(regexp_replace(regexp_replace(city, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g')),
               lower(regexp_replace(regexp_replace(country, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g'))) AS entity_id
    FROM star_supplier
)
SELECT sale_id, coalesce(c.person_id, f.customer_id) AS customer_id, coalesce(s.entity_id, f.seller_id) AS seller_id,
       coalesce(p.entity_id, f.product_id) AS product_id, coalesce(o.entity_id, f.store_id) AS store_id,
       coalesce(u.entity_id, f.supplier_id) AS supplier_id, sale_date, quantity, total_price
FROM star_sale f
LEFT JOIN person_ids c ON c.customer_id = f.customer_id
LEFT JOIN sellers s ON s.seller_id = f.seller_id
LEFT JOIN products p ON p.product_id = f.product_id
LEFT JOIN stores o ON o.store_id = f.store_id
LEFT JOIN suppliers u ON u.supplier_id = f.supplier_id
