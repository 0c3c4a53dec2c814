"""Compute the six reports from a star and write each sorted by its sort key.

The sort key of each report comes from the catalog (``sort_position`` in
``table_columns``). Sorted Parquet lets dashboards that filter on the leading
key (country, category, year) skip whole row groups by their min/max
statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.audit import row_count_audit
from starloom.operators.marts import REPORT_SORT_KEYS, all_reports
from starloom.sources.catalog import Catalog
from starloom.sources.store import TableStore

REPORT_ORDER = list(REPORT_SORT_KEYS)


def build_marts(
    star: dict[str, DataFrame],
    store: TableStore,
    catalog: Catalog | None = None,
    parallelism: int = 3,
) -> DataFrame:
    """Write the six reports; return (mart_name, row_count) of what was written.

    Each report reads the two to four columns of the fact that it needs and sums
    them up in every task; customers and products have nearly as many keys as
    there are sales, so a shared table of sums would be larger than the fact.
    The six report writes are independent; ``parallelism`` of them run at a time.
    """
    reports = all_reports(star)
    keys = {
        name: catalog.sort_key(name) if catalog is not None else REPORT_SORT_KEYS[name]
        for name in REPORT_ORDER
    }
    store.write_all({name: reports[name] for name in REPORT_ORDER}, keys, parallelism)
    counts = row_count_audit({name: store.read(name) for name in REPORT_ORDER})
    return counts.select(F.col("table_name").alias("mart_name"), "row_count")


def read_in_written_order(store: TableStore, table: str) -> DataFrame:
    """A sorted table's rows with ``row_position``, their 1-based written place.

    Spark writes the range partitions of a sort in order, one file per task,
    numbered ``part-00000``, ``part-00001``...; within a file the rows keep their
    order. The position is the file's offset plus the row's index in the file:
    the offsets come from one count per file, so no task ever sees all rows.
    """
    rows = store.read(table).select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    files = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    part = F.regexp_extract("_file", r"part-([0-9]+)", 1).cast("bigint")
    chunk = F.regexp_extract("_file", r"-c([0-9]+)", 1).cast("bigint")
    # One row per written file: the window orders the files, not the rows.
    before = Window.orderBy(part, chunk, "_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    data = [c for c in rows.columns if c not in ("_file", "_row")]
    return rows.join(offsets, "_file").select(
        *data, (F.col("_offset") + F.col("_row") + 1).cast("bigint").alias("row_position")
    )


def sorted_export(
    report: DataFrame, store: TableStore, table: str, sort_key: list[str]
) -> DataFrame:
    """Write ``report`` sorted by ``sort_key`` and read it back with positions."""
    store.write(table, report, sort_by=sort_key)
    return read_in_written_order(store, table)
