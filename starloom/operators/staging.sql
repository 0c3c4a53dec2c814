-- Staging rows: records of files ending in .csv (any case), tagged with the file number.
SELECT *,
       CASE WHEN regexp_matches(source_file, '\(([0-9]+)\)')
            THEN TRY_CAST(regexp_extract(source_file, '\(([0-9]+)\)', 1) AS INTEGER)
            ELSE 0 END AS file_id
FROM sale_records
WHERE lower(source_file) LIKE '%.csv'
