"""Bounded samples of labelled documents for training small classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One document in three is kept out of every training sample, to measure on.
FOLDS, HELD_OUT_FOLD = 3, 1
# Rows expected of every group in a sample by groups, as far as the group has them.
LEAST_OF_GROUP = 20


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training; NULL ids are not."""
    fold = F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS))
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))


def _threshold(size: int, total: int) -> int:
    """The 64-bit hash up to which ``size`` of ``total`` rows are expected."""
    return min(2**63 - 1, (size << 64) // total - 2**63)


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` rows at most, chosen by a hash of the whole row and so repeatable."""
    total = rows.count()
    if total <= size:
        return rows
    return rows.where(F.xxhash64(*rows.columns, F.lit("sample")) <= _threshold(size, total))


def bounded_sample_by(rows: DataFrame, size: int, group: str) -> DataFrame:
    """About ``size`` rows, dealt evenly over the values of ``group``, so that rare ones are not missed.

    What a small group leaves over goes to the larger ones. With very many
    groups the sample grows to ``LEAST_OF_GROUP`` rows of each.
    """
    totals = sorted((r["count"], r[group]) for r in rows.where(F.col(group).isNotNull()).groupBy(group).count().collect())
    if sum(total for total, _ in totals) <= size:
        return rows.where(F.col(group).isNotNull())
    thresholds, left = [], size
    for i, (total, value) in enumerate(totals):
        share = min(total, max(LEAST_OF_GROUP, left // (len(totals) - i)))
        left -= share
        thresholds.append((value, _threshold(share, total)))
    known = rows.sparkSession.createDataFrame(thresholds, f"{group} {rows.schema[group].dataType.simpleString()}, threshold long")
    return rows.join(F.broadcast(known), group).where(F.xxhash64(*rows.columns, F.lit("sample")) <= F.col("threshold")).drop("threshold")
