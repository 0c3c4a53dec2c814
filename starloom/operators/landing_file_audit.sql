-- Per delivered file: accepted, file number, record count, id range, shared number.
WITH f AS (
    SELECT source_file,
           lower(source_file) LIKE '%.csv' AS accepted,
           CASE WHEN regexp_matches(source_file, '\(([0-9]+)\)')
                THEN TRY_CAST(regexp_extract(source_file, '\(([0-9]+)\)', 1) AS INTEGER)
                ELSE 0 END AS file_id,
           count(*) AS record_count,
           CAST(min(CASE WHEN regexp_full_match(trim(id), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                    THEN TRY_CAST(trunc(TRY_CAST(trim(id) AS DECIMAL(38,10))) AS INTEGER) END) AS BIGINT) AS min_id,
           CAST(max(CASE WHEN regexp_full_match(trim(id), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                    THEN TRY_CAST(trunc(TRY_CAST(trim(id) AS DECIMAL(38,10))) AS INTEGER) END) AS BIGINT) AS max_id
    FROM sale_records
    GROUP BY source_file
)
SELECT f.*,
       EXISTS (SELECT 1 FROM f g WHERE g.accepted AND g.file_id = f.file_id AND g.source_file <> f.source_file)
           AS shared_number
FROM f
