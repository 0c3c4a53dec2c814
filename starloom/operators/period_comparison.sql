-- uses: report_time
WITH d AS (
    SELECT year, month, total_revenue, year * 12 + month - 1 AS idx
    FROM report_time
    WHERE year IS NOT NULL AND month IS NOT NULL
)
SELECT d.year, d.month, d.total_revenue,
       pm.total_revenue AS prev_month_revenue,
       py.total_revenue AS prev_year_revenue
FROM d
LEFT JOIN d pm ON pm.idx = d.idx - 1
LEFT JOIN d py ON py.idx = d.idx - 12
