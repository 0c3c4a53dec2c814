"""Relational databases over JDBC, for loading the star into an operational store.

Reads can be parallel: give a numeric ``partition_column`` with its bounds and
Spark issues ``num_partitions`` range queries instead of one. Writes append by
column name in batches; the database's own keys may reject bad rows. No
credentials are built in: pass them in ``properties``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_options(
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> dict[str, str]:
    """Options of a JDBC read of a whole table."""
    options = {"url": url, "dbtable": table, "fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        options.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    return options


def write_options(
    url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 1000
) -> dict[str, str]:
    """Options of a JDBC append in batches of ``batch_size`` rows."""
    return {"url": url, "dbtable": table, "batchsize": str(batch_size), **(properties or {})}


def jdbc_scan(spark: SparkSession, url: str, table: str, **kwargs) -> DataFrame:
    """A whole database table, its schema taken from the database."""
    return spark.read.format("jdbc").options(**read_options(url, table, **kwargs)).load()


def jdbc_append(df: DataFrame, url: str, table: str, properties=None, batch_size: int = 1000) -> None:
    """Append ``df`` to an existing table, matching columns by name.

    Each task writes its partition in its own transaction; ``batch_size`` rows
    go to the database per round trip.
    """
    df.write.format("jdbc").options(
        **write_options(url, table, properties, batch_size)
    ).mode("append").save()


def append_tables(tables: dict[str, DataFrame], url: str, properties=None, batch_size: int = 1000) -> None:
    """Append several tables, one after the other, each to the table of its name."""
    for name, df in tables.items():
        jdbc_append(df, url, name, properties, batch_size)
