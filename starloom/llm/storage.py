"""Intermediate tables, batch sizes and id filters shared by the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import shared_dir

# Rows and bytes of one Arrow batch handed to Python. Documents may be long,
# so a batch is bounded in bytes too.
BATCH_ROWS = 2_000
BATCH_BYTES = 4 * 1024 * 1024

# Ids that may be broadcast: 8 bytes each, so at most about 16 MB. Larger sets
# are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def bound_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches of this session's Python stages, and what reading their texts takes.

    Vectored reads fetch a whole column of texts at once, and every reading thread
    keeps a buffer of that size outside the heap.
    """
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared storage and read it back.

    This cuts the lineage in a way that survives the loss of executors, and
    gives the planner the true size of the table.
    """
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _sized(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else ids


def without_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows whose key is not in ``ids`` (one column, a written table). NULL keys stay."""
    return rows.join(_sized(ids), key, "left_anti")


def only_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows whose key is in ``ids`` (one column, a written table)."""
    return rows.join(_sized(ids), key, "left_semi")
