-- uses: staging
-- Missing, distinct, shortest, longest and most frequent values of every export column.
WITH records AS (
    SELECT * EXCLUDE (source_file, file_id) FROM staging
), names AS (
    SELECT column_name FROM table_columns WHERE table_name = 'mock_data' AND column_name <> 'file_id'
), pairs AS (
    SELECT column_name, value FROM records UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT column_name, value, count(*) AS n FROM pairs GROUP BY column_name, value
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value IS NULL, n DESC, encode(value)) AS place FROM counted
)
SELECT column_name, CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS null_count, count(value) AS distinct_count,
       CAST(min(length(value)) AS INTEGER) AS min_length, CAST(max(length(value)) AS INTEGER) AS max_length,
       max(value) FILTER (place = 1) AS top_value, max(n) FILTER (place = 1 AND value IS NOT NULL) AS top_count
FROM names LEFT JOIN ranked USING (column_name)
GROUP BY column_name
