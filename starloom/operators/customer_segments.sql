-- uses: person_ids
-- Last sale, sales and spend per person with their scores among all buyers.
WITH buyers AS (
    SELECT person_id, max(sale_date) AS last_sale, count(*) AS order_count, sum(total_price) AS total_spent
    FROM star_sale JOIN person_ids USING (customer_id)
    WHERE sale_date IS NOT NULL AND total_price IS NOT NULL
    GROUP BY person_id
)
SELECT person_id, last_sale, order_count, CAST(total_spent AS DOUBLE) AS total_spent,
       CAST((5 * count(*) OVER (ORDER BY last_sale) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST((5 * count(*) OVER (ORDER BY order_count) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST((5 * count(*) OVER (ORDER BY total_spent) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM buyers
