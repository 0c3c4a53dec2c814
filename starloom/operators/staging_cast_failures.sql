-- uses: staging
-- Present staging values that fail the typing rule of their column.
WITH cells AS (
    UNPIVOT (SELECT source_file, id AS record_id, id, customer_age, product_quantity, product_reviews,
                    sale_customer_id, sale_seller_id, sale_product_id, sale_quantity, product_price,
                    product_weight, sale_total_price, product_rating, sale_date, product_release_date,
                    product_expiry_date
             FROM staging)
    ON COLUMNS(* EXCLUDE (source_file, record_id))
    INTO NAME column_name VALUE value
)
SELECT source_file, record_id AS id, column_name, value
FROM cells
WHERE CASE
    WHEN column_name IN ('product_price', 'product_weight', 'sale_total_price') THEN
        NOT regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
        OR TRY_CAST(trim(value) AS DECIMAL(10,2)) IS NULL
    WHEN column_name = 'product_rating' THEN
        NOT regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
        OR TRY_CAST(trim(value) AS DECIMAL(3,1)) IS NULL
    WHEN column_name IN ('sale_date', 'product_release_date', 'product_expiry_date') THEN
        NOT regexp_full_match(trim(value), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        OR try_strptime(trim(value), '%m/%d/%Y') IS NULL
    ELSE
        NOT regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
        OR TRY_CAST(trunc(TRY_CAST(trim(value) AS DECIMAL(38,10))) AS INTEGER) IS NULL
END
