-- uses: report_quality
SELECT count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND stddev_samp(rating) > 0 AND stddev_samp(total_sold) > 0
            THEN greatest(-1.0, least(1.0, corr(rating, total_sold))) END AS correlation
FROM report_quality
WHERE rating IS NOT NULL AND total_sold IS NOT NULL
