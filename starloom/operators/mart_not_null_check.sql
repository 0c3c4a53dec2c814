-- uses: report_products, report_customers, report_time, report_stores, report_suppliers, report_quality
-- NULL counts in report columns declared non-nullable.
WITH t_report_products AS (SELECT COLUMNS(*)::VARCHAR FROM report_products),
t_report_customers AS (SELECT COLUMNS(*)::VARCHAR FROM report_customers),
t_report_time AS (SELECT COLUMNS(*)::VARCHAR FROM report_time),
t_report_stores AS (SELECT COLUMNS(*)::VARCHAR FROM report_stores),
t_report_suppliers AS (SELECT COLUMNS(*)::VARCHAR FROM report_suppliers),
t_report_quality AS (SELECT COLUMNS(*)::VARCHAR FROM report_quality),
cells AS (
    SELECT 'report_products' AS table_name, column_name, value
    FROM t_report_products UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'report_customers' AS table_name, column_name, value
    FROM t_report_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'report_time' AS table_name, column_name, value
    FROM t_report_time UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'report_stores' AS table_name, column_name, value
    FROM t_report_stores UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'report_suppliers' AS table_name, column_name, value
    FROM t_report_suppliers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'report_quality' AS table_name, column_name, value
    FROM t_report_quality UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT DISTINCT table_name, column_name FROM table_columns WHERE NOT nullable
)
SELECT c.table_name, c.column_name, count(*) AS null_count
FROM cells c
JOIN declared d ON d.table_name = c.table_name AND d.column_name = c.column_name
WHERE c.value IS NULL
GROUP BY c.table_name, c.column_name
