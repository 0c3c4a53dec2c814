-- The declared columns of every table with their Spark type names.
SELECT table_name, position, column_name,
       CASE
           WHEN upper(data_type) IN ('TEXT', 'STRING') OR upper(data_type) LIKE 'VARCHAR%' THEN 'string'
           WHEN upper(data_type) IN ('INTEGER', 'INT', 'INT32') THEN 'int'
           WHEN upper(data_type) IN ('BIGINT', 'INT64') THEN 'bigint'
           WHEN upper(data_type) = 'DATE' THEN 'date'
           WHEN upper(data_type) IN ('FLOAT64', 'DOUBLE') THEN 'double'
           WHEN upper(data_type) LIKE 'DECIMAL%' THEN lower(replace(data_type, ' ', ''))
       END AS spark_type
FROM (SELECT DISTINCT table_name, position, column_name, data_type FROM table_columns)
