-- uses: staging
-- Staging values longer than the declared length of the star column they load into.
WITH cells AS (
    UNPIVOT (SELECT source_file, id AS record_id, * EXCLUDE (source_file, file_id) FROM staging)
    ON COLUMNS(* EXCLUDE (source_file, record_id))
    INTO NAME source_column VALUE value
),
rules AS (
    SELECT DISTINCT table_name, column_name, source_column, max_length
    FROM table_columns
    WHERE max_length IS NOT NULL AND source_column IS NOT NULL
)
SELECT c.source_file, c.record_id AS id, r.table_name, r.column_name,
       CAST(length(c.value) AS INTEGER) AS length, CAST(r.max_length AS INTEGER) AS max_length
FROM cells c
JOIN rules r ON r.source_column = c.source_column
WHERE length(c.value) > r.max_length
