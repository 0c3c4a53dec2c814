-- uses: staging
-- The staging table as loaded from the export files: file_id and the 50 text columns.
SELECT file_id, * EXCLUDE (source_file, file_id) FROM staging
