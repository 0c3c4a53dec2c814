-- uses: typed_staging
-- Product dimension: one typed row per non-NULL record key, the smallest attribute tuple (NULLs first).
SELECT product_id, name, category, price, quantity, pet_category, weight, color, size, brand, material,
       description, rating, reviews, release_date, expiry_date
FROM (
    SELECT record_key AS product_id, product_name AS name, product_category AS category, price_d AS price,
           product_quantity_int AS quantity, pet_category, weight_d AS weight, product_color AS color,
           product_size AS size, product_brand AS brand, product_material AS material,
           product_description AS description, rating_d AS rating, reviews_int AS reviews,
           release_date_d AS release_date, expiry_date_d AS expiry_date,
           row_number() OVER (PARTITION BY record_key ORDER BY
               product_name NULLS FIRST, product_category NULLS FIRST, price_d NULLS FIRST,
               product_quantity_int NULLS FIRST, pet_category NULLS FIRST, weight_d NULLS FIRST,
               product_color NULLS FIRST, product_size NULLS FIRST, product_brand NULLS FIRST,
               product_material NULLS FIRST, product_description NULLS FIRST, rating_d NULLS FIRST,
               reviews_int NULLS FIRST, release_date_d NULLS FIRST, expiry_date_d NULLS FIRST) AS rn
    FROM typed_staging
    WHERE record_key IS NOT NULL
)
WHERE rn = 1
