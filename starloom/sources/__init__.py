"""Sources and sinks: the CSV landing folder, Parquet tables, the catalog, JDBC."""
