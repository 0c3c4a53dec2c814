-- uses: staging
-- Staging rows with every value typed by its rule and the keys of the star.
WITH t AS (
    SELECT *,
           list_transform(
               [id, sale_customer_id, sale_seller_id, sale_product_id, sale_quantity,
                customer_age, product_quantity, product_reviews],
               lambda v: CASE WHEN regexp_full_match(trim(v), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                         THEN TRY_CAST(trunc(TRY_CAST(trim(v) AS DECIMAL(38,10))) AS INTEGER) END
           ) AS ints,
           list_transform(
               [sale_date, product_release_date, product_expiry_date],
               lambda v: CASE WHEN regexp_full_match(trim(v), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                         THEN try_strptime(trim(v), '%m/%d/%Y')::DATE END
           ) AS dates
    FROM staging
)
SELECT *,
       file_id::BIGINT * 1000 + ints[1] AS record_key,
       file_id::BIGINT * 1000 + ints[2] AS customer_ref,
       file_id::BIGINT * 1000 + ints[3] AS seller_ref,
       file_id::BIGINT * 1000 + ints[4] AS product_ref,
       ints[5] AS quantity_int,
       ints[6] AS age_int,
       ints[7] AS product_quantity_int,
       ints[8] AS reviews_int,
       dates[1] AS sale_date_d,
       dates[2] AS release_date_d,
       dates[3] AS expiry_date_d,
       CASE WHEN regexp_full_match(trim(sale_total_price), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN TRY_CAST(trim(sale_total_price) AS DECIMAL(10,2)) END AS total_price_d,
       CASE WHEN regexp_full_match(trim(product_price), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN TRY_CAST(trim(product_price) AS DECIMAL(10,2)) END AS price_d,
       CASE WHEN regexp_full_match(trim(product_weight), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN TRY_CAST(trim(product_weight) AS DECIMAL(10,2)) END AS weight_d,
       CASE WHEN regexp_full_match(trim(product_rating), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN TRY_CAST(trim(product_rating) AS DECIMAL(3,1)) END AS rating_d,
       concat_ws('|', coalesce(store_name, ''), coalesce(store_location, ''), coalesce(store_city, ''),
                 coalesce(store_state, ''), coalesce(store_country, ''), coalesce(store_phone, ''),
                 coalesce(store_email, '')) AS store_text,
       concat_ws('|', coalesce(supplier_name, ''), coalesce(supplier_contact, ''),
                 coalesce(supplier_email, ''), coalesce(supplier_phone, ''),
                 coalesce(supplier_address, ''), coalesce(supplier_city, ''),
                 coalesce(supplier_country, '')) AS supplier_text
FROM t
