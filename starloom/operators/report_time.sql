-- Revenue, mean sale and sales per calendar month; undated sales form the NULL month.
SELECT CAST(year(sale_date) AS INTEGER) AS year,
       CAST(month(sale_date) AS INTEGER) AS month,
       CAST(sum(total_price) AS DOUBLE) AS total_revenue,
       CASE WHEN count(total_price) > 0 THEN
           ((2 * CAST(sum(total_price) * 100 AS HUGEINT) + count(total_price))
            // (2 * count(total_price)))::DOUBLE / 100 END AS avg_order,
       count(*) AS order_count
FROM star_sale
GROUP BY 1, 2
