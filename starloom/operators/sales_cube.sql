-- uses: person_ids
-- Revenue, units, sales and buyers for all subsets of four traits.
WITH traits AS (
    SELECT CAST(year(sale_date) AS INTEGER) AS year, p.category, c.country AS customer_country, s.country AS store_country,
           total_price, f.quantity, person_id
    FROM star_sale f
    LEFT JOIN star_product p USING (product_id)
    LEFT JOIN star_store s USING (store_id)
    LEFT JOIN star_customer c USING (customer_id)
    LEFT JOIN person_ids i USING (customer_id)
)
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(customer_country) = 0 THEN 'customer_country' END,
                 CASE WHEN grouping(store_country) = 0 THEN 'store_country' END) AS grouped_by,
       year, category, customer_country, store_country, CAST(sum(total_price) AS DOUBLE) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(*) AS sales, count(DISTINCT person_id) AS buyers
FROM traits
GROUP BY CUBE (year, category, customer_country, store_country)
