"""Reports as keyed field-value records, the form that key-value and document stores load in bulk."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.marts import REPORT_KEYS
from starloom.sources.store import TableStore

RECORD_TABLE = "report_records"
# Ratings have one decimal, all other doubles are money.
_ONE_DECIMAL = {"rating", "avg_rating"}


def _as_text(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    if isinstance(df.schema[column].dataType, T.DoubleType):
        return c.cast(f"decimal(20,{1 if column in _ONE_DECIMAL else 2})").cast("string")
    return c.cast("string")


def report_records(name: str, report: DataFrame) -> DataFrame:
    """``record_key``, ``field`` and ``value`` of every value in a report that is not NULL.

    The key is the report's name and the values of its key columns, joined by
    colons. Backslashes and colons inside a text get a backslash, and NULL is
    ``\\N``, so no two rows share a key.
    """
    def part(column: str) -> Column:
        text = _as_text(report, column)
        if isinstance(report.schema[column].dataType, T.StringType):
            text = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(":"), F.lit("\\:"))
        return F.coalesce(text, F.lit("\\N"))

    key = F.concat_ws(":", F.lit(name), *map(part, REPORT_KEYS[name]))
    fields = F.array(*(F.struct(F.lit(c).alias("field"), _as_text(report, c).alias("value")) for c in report.columns))
    return report.select(key.alias("record_key"), F.explode(fields).alias("f")).select("record_key", "f.field", "f.value").where("value IS NOT NULL")


def export_records(reports: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Write the records of all reports, replacing earlier ones; return them as written."""
    store.write(RECORD_TABLE, reduce(DataFrame.unionByName, (report_records(n, df) for n, df in reports.items())))
    return store.read(RECORD_TABLE)
