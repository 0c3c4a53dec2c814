-- uses: person_ids
-- Buyers, sales and revenue by month of first purchase and months since then.
WITH bought AS (
    SELECT person_id, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, total_price
    FROM star_sale JOIN person_ids USING (customer_id)
    WHERE sale_date IS NOT NULL
), dated AS (
    SELECT *, min(sale_month) OVER (PARTITION BY person_id) AS cohort_month FROM bought
), sizes AS (
    SELECT cohort_month, count(DISTINCT person_id) AS persons FROM dated GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, sale_month) AS INTEGER) AS months_since,
       count(DISTINCT person_id) AS customer_count, count(*) AS order_count, CAST(sum(total_price) AS DOUBLE) AS revenue,
       count(DISTINCT person_id) / any_value(persons) AS retention
FROM dated JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since
