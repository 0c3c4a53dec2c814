"""Create the declared tables that do not exist yet.

Staging, star and report tables are created empty with their declared
schema; a table that already exists is left exactly as it is, rows included,
so running the declaration again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.sources.catalog import Catalog
from starloom.sources.store import TableStore

DECLARED_SCHEMA = "table_name string, position int, column_name string, spark_type string"


def declare_tables(catalog: Catalog, store: TableStore) -> DataFrame:
    """Create missing tables; return every declared table's columns as read back."""
    spark = store.spark
    missing = [t for t in catalog.tables if not store.exists(t)]
    store.write_all({t: spark.createDataFrame([], catalog.schema(t)) for t in missing})
    rows = [
        (table, position, field.name, field.dataType.simpleString())
        for table in catalog.tables
        for position, field in enumerate(store.read(table).schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, DECLARED_SCHEMA)
