"""Structured Streaming over the CSV landing folder.

``start_staging_stream`` keeps the staging table current as export files
land: the file source remembers in its checkpoint which files it has read,
and the Parquet file sink commits each micro-batch through its own metadata
log, so after a stop and restart every file is loaded exactly once.

``start_monthly_stream`` maintains the monthly sales report while files
land. The running sums live in the state store of the checkpoint; every
micro-batch writes the complete, current monthly table as a new snapshot of
the store, so readers always see a whole table. No watermark is set on
purpose: exports carry sales months older than the newest ones, and every
late sale must still count. The state holds one row per calendar month, so it
stays small however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions import mean_half_up, money
from starloom.operators.star import fact_sales
from starloom.sources.landing import stream_landing
from starloom.sources.store import TableStore

MONTHLY_TABLE = "report_time"

# Micro-batches read at most this many new export files, so a first start over
# a large backlog runs as many bounded batches rather than one huge one.
FILES_PER_TRIGGER = 1000


def start_staging_stream(
    spark: SparkSession,
    landing: str,
    staging_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_trigger: int | None = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Append the records of new export files to the Parquet staging folder.

    With ``available_now`` the query processes every file present and stops,
    which suits scheduled runs; otherwise it keeps running, triggered as files
    arrive.
    """
    rows = stream_landing(spark, landing, files_per_trigger)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", staging_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Running sums per calendar month of a stream of sales."""
    return sales.groupBy(
        F.year("sale_date").cast("int").alias("year"), F.month("sale_date").cast("int").alias("month")
    ).agg(
        F.sum("total_price").alias("_revenue"),
        F.count("total_price").alias("_priced"),
        F.count(F.lit(1)).alias("order_count"),
    )


def finish_monthly(totals: DataFrame) -> DataFrame:
    """The monthly report columns from the running sums."""
    return totals.select(
        "year",
        "month",
        money(F.col("_revenue")).alias("total_revenue"),
        mean_half_up(F.col("_revenue"), F.col("_priced")).alias("avg_order"),
        "order_count",
    )


def start_monthly_stream(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_trigger: int | None = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Keep the monthly report in ``store`` current as export files land."""
    sales = fact_sales(stream_landing(spark, landing, files_per_trigger))
    totals = monthly_totals(sales.select("sale_date", "total_price"))

    def publish(batch: DataFrame, _epoch: int) -> None:
        # One row per calendar month: a single sorted file, with no range sampling. The rows
        # are shuffled into it, so that no task holds the state of all partitions at once.
        monthly = finish_monthly(batch).repartition(1).sortWithinPartitions("year", "month")
        store.write(MONTHLY_TABLE, monthly)

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
