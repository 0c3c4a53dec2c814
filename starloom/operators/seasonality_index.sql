-- uses: report_time
-- Each calendar month's revenue against an average month of its year, over full years.
WITH full_years AS (
    SELECT year, CAST(sum(CAST(total_revenue AS DECIMAL(20, 2))) AS DOUBLE) / 12 AS average
    FROM report_time WHERE year IS NOT NULL
    GROUP BY year
    HAVING count(total_revenue) = 12 AND sum(total_revenue) > 0
)
SELECT month, count(*) AS year_count, avg(total_revenue / average) AS seasonal_index,
       min(total_revenue / average) AS lowest_ratio, max(total_revenue / average) AS highest_ratio
FROM report_time JOIN full_years USING (year)
GROUP BY month
