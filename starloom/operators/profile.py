"""What the columns of a table hold: missing, distinct, shortest, longest and most frequent values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per text column of ``rows``, from a single scan.

    All columns are turned into (column, value) pairs and counted; a value that
    fills a column is one row per task before the shuffle. Values compare as
    exact text. Of equally frequent values the first in code-point order counts.
    """
    values = rows.select(*columns).unpivot([], columns, "column_name", "value").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    first = F.min(F.when(known, F.struct((-F.col("n")).alias("rank"), "value")))
    found = values.groupBy("column_name").agg(
        F.sum(F.when(~known, F.col("n"))).alias("null_count"), F.count("value").alias("distinct_count"),
        F.min(F.length("value")).alias("min_length"), F.max(F.length("value")).alias("max_length"), first.alias("top"))
    # Without any rows there are no pairs, yet every column has its line.
    names = rows.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("null_count", F.lit(0)).alias("null_count"), F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
        "min_length", "max_length", F.col("top.value").alias("top_value"), (-F.col("top.rank")).alias("top_count"))
