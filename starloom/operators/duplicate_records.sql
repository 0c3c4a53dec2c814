-- uses: staging
-- Staging rows present two or more times, equal in file_id and all 50 values.
WITH g AS (
    SELECT COLUMNS(* EXCLUDE (source_file)), min(source_file) AS first_file, count(*) AS copies
    FROM staging
    GROUP BY ALL
)
SELECT first_file AS source_file, id, copies FROM g WHERE copies > 1
