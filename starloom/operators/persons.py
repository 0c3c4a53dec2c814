"""Customers as persons: one record for all ids that share an email.

The same person is recorded under many customer ids. Ids belong together when
their emails are equal without outer white space and letter case; a customer
without an email is a person of its own. A guest-checkout address that holds a
large share of the ids is one person: it collapses in every task before it is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import email_key
from starloom.operators.entities import entity_ids, settled
from starloom.sources.tables import stored

SCORES = 5


def master_records(customers: DataFrame) -> DataFrame:
    """One row per person, every column with the latest value that is known.

    ``person_id`` is the smallest of the person's ids and ``id_count`` their
    number; ``entities.settled`` says where the other columns come from.
    """
    emails = customers.withColumn("email", email_key("email"))
    return settled(emails, "customer_id", F.col("email")).withColumnRenamed("entity_id", "person_id")


def person_ids(customers: DataFrame, *kept: str) -> DataFrame:
    """``customer_id`` and ``person_id`` of every customer row, and its columns ``kept``."""
    return entity_ids(customers, "customer_id", email_key("email"), *kept).withColumnRenamed("entity_id", "person_id")


def _at_or_below(rows: DataFrame, column: str) -> DataFrame:
    """Every value of ``column`` with the number of rows that have it or a smaller one.

    Values are dealt into ranges and counted up within each; the totals of the
    ranges before, one row per range, are added.
    """
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    dealt = stored(counts.repartitionByRange(column).withColumn("range", F.spark_partition_id()))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("range").agg(F.sum("n").alias("n")).select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("range").orderBy(column).rowsBetween(Window.unboundedPreceding, 0)
    return dealt.join(offsets, "range").select(F.col(column).alias("value"), (F.col("before") + F.sum("n").over(within)).alias("n"))


def segments(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Last sale, sales and spend per person, each scored from 1 to 5 among all buyers.

    A score is five times the share of buyers with the same value or a smaller
    one, rounded up, so equal values share a score and the greatest scores 5.
    Sales without a known customer, date or total take no part.
    """
    sales = fact.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull() & F.col("total_price").isNotNull())
    per_id = sales.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_sale"), F.count(F.lit(1)).alias("order_count"), F.sum("total_price").alias("total_spent"))
    buyers = stored(per_id.join(person_ids(customers), "customer_id").groupBy("person_id").agg(
        F.max("last_sale").alias("last_sale"), F.sum("order_count").alias("order_count"),
        F.sum("total_spent").cast("decimal(20,2)").alias("total_spent")))
    total = buyers.count()

    def score(column: str):
        # The greatest value of each score but the last tells the scores apart.
        ends = _at_or_below(buyers, column).agg(*(
            F.max(F.when(F.col("n") * SCORES <= k * total, F.col("value"))).alias(f"end{k}") for k in range(1, SCORES))).first()
        return sum((F.when(F.col(column) > F.lit(end), 1).otherwise(0) for end in ends if end is not None), F.lit(1 + ends.count(None))).cast("int")

    return buyers.select(
        "person_id", "last_sale", "order_count", F.col("total_spent").cast("double").alias("total_spent"),
        score("last_sale").alias("recency_score"), score("order_count").alias("frequency_score"), score("total_spent").alias("monetary_score"))


def cohorts(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers, sales and revenue by month of first purchase and months since then.

    Sales are first reduced to one row per id and month, then to one per person
    and month, so a person with very many sales is a few rows. Sales without a
    known customer or date take no part.
    """
    months = fact.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull()).groupBy(
        "customer_id", F.trunc("sale_date", "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("sales"), F.sum("total_price").alias("revenue"))
    per_person = months.join(person_ids(customers), "customer_id").groupBy("person_id", "month").agg(
        F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("person_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    grouped = per_person.withColumn("cohort_month", first).groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("customer_count"), F.sum("sales").alias("order_count"),
        F.sum("revenue").cast("decimal(20,2)").cast("double").alias("revenue"))
    # Every person of a cohort bought in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customer_count"))).over(Window.partitionBy("cohort_month"))
    return grouped.withColumn("retention", F.col("customer_count") / size)
