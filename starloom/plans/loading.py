"""End-to-end loads: CSV landing folder -> staging -> star -> reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.audit import row_count_audit
from starloom.plans.marts_load import REPORT_ORDER, build_marts
from starloom.plans.star_load import build_star
from starloom.operators.star import STAR_WRITE_ORDER
from starloom.sources.catalog import Catalog
from starloom.sources.landing import exact_header_session, read_landing
from starloom.sources.store import TableStore

STAGING_TABLE = "mock_data"


def load_staging(spark: SparkSession, landing: str, store: TableStore) -> DataFrame:
    """Load every export file of ``landing`` into the staging table.

    One multi-file scan (no union per file), written as the new contents of
    the staging table, replacing any earlier load. Returns the staging rows as
    written.
    """
    store.write(STAGING_TABLE, read_landing(exact_header_session(spark), landing))
    return store.read(STAGING_TABLE)


def append_staging(spark: SparkSession, landing: str, store: TableStore) -> DataFrame:
    """Add the records of every export file of ``landing`` to the staging table.

    Rows and files that are there stay as they are, so a file delivered again
    adds its records again; ``load_staging`` is the load that replaces. Returns
    the whole staging table.
    """
    store.append(STAGING_TABLE, read_landing(exact_header_session(spark), landing))
    return store.read(STAGING_TABLE)


def compact_staging(store: TableStore) -> DataFrame:
    """Merge the small files that deliveries left in the staging table; return its unchanged rows."""
    store.compact(STAGING_TABLE)
    return store.read(STAGING_TABLE)


def csv_to_marts(
    spark: SparkSession, landing: str, store: TableStore, table_columns: DataFrame
) -> DataFrame:
    """Landing folder to reports, then one row count per written table.

    Each stage reads what the previous one wrote, so later stages never
    recompute the CSV parse and a failure can be resumed from the last table.
    """
    staging = load_staging(spark, landing, store)
    catalog = Catalog.from_frame(table_columns)
    star = build_star(staging, store, table_columns)
    build_marts(star, store, catalog)
    tables = [STAGING_TABLE, *STAR_WRITE_ORDER, *REPORT_ORDER]
    return row_count_audit({name: store.read(name) for name in tables})
