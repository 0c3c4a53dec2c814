"""Reading the warehouse's Parquet tables from a folder.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy: Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from starloom.session import shared_dir

STAR_TABLES = [
    "star_sale", "star_customer", "star_seller", "star_product", "star_store", "star_supplier",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_star(spark: SparkSession, tables_dir: str, names=None) -> dict[str, DataFrame]:
    """The stored star tables ``star_*`` of a tables folder."""
    return {n: read_table(spark, tables_dir, n) for n in (names or STAR_TABLES)}


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder of the cluster's shared storage and read back.

    The planner then knows the true size of a small result of a large input, and
    broadcasts it instead of shuffling the large side of the next join.
    """
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_all(frames: dict[str, DataFrame], parallelism: int = 6) -> dict[str, DataFrame]:
    """Several frames ``stored``, their jobs overlapping."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return dict(zip(frames, pool.map(stored, frames.values())))
