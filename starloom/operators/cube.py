"""Sales summed up for every combination of year, category and countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.persons import person_ids

TRAITS = ("year", "category", "customer_country", "store_country")
# Orders whose beginnings, from the given length on, are the 16 subsets of the traits, each once.
ORDERS = (
    (("year", "category", "customer_country", "store_country"), 0),
    (("category", "customer_country", "store_country"), 1),
    (("customer_country", "store_country", "year"), 1),
    (("store_country", "year", "category"), 1),
    (("year", "customer_country"), 2),
    (("category", "store_country"), 2),
)


def _subset(traits: tuple[str, ...]) -> int:
    """A subset's number: bit i says whether trait i is in it."""
    return sum(1 << TRAITS.index(trait) for trait in traits)


def _with_firsts(per_person: DataFrame) -> DataFrame:
    """``per_person`` with ``firsts``: in which subsets a row is the first of its person with its values.

    A person's rows are sorted in six orders. A row is the first in a subset if the row
    before it differs in the subset's traits, so every person is counted once per group
    without a row per subset. Sales without a person are first in none.
    """
    rows = per_person.withColumn("firsts", F.lit(0))
    for order, shortest in ORDERS:
        rows = rows.withColumn("before", F.lag(F.struct(*order)).over(Window.partitionBy("person_id").orderBy(*order)))
        firsts, differs = F.col("firsts"), F.col("before").isNull()
        for length in range(len(order) + 1):
            if length:
                trait = order[length - 1]
                differs = differs | ~F.col(f"before.{trait}").eqNullSafe(F.col(trait))
            if length >= shortest:
                firsts = firsts.bitwiseOR(F.when(differs, 1 << _subset(order[:length])).otherwise(0))
        rows = rows.withColumn("firsts", firsts)
    return rows.withColumn("firsts", F.when(F.col("person_id").isNotNull(), F.col("firsts")).otherwise(0)).drop("before")


def sales_cube(fact: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, units, sales and buyers for each of the 16 subsets of ``TRAITS``.

    ``grouped_by`` names the traits of a subset, which tells a missing value from a
    total. A sale without a date or a known reference counts with that trait missing,
    so every subset adds up to the same totals. Buyers are persons, not customer ids.

    Sales are summed up per person and traits first, so a person with very many sales
    is a few rows. These are dealt by person once and summed up per traits, with the
    number of new persons for each subset; only these few sums are repeated 16 times.
    """
    sales = (
        fact.select("customer_id", "product_id", "store_id", F.year("sale_date").alias("year"), "total_price", "quantity")
        .join(stores.select("store_id", F.col("country").alias("store_country")), "store_id", "left")
        .join(products.select("product_id", "category"), "product_id", "left")
        .join(person_ids(customers, "country").withColumnRenamed("country", "customer_country"), "customer_id", "left"))
    sums = [F.sum("revenue").alias("revenue"), F.sum("units").alias("units"), F.sum("sales").alias("sales")]
    per_person = sales.groupBy("person_id", *TRAITS).agg(
        F.sum("total_price").alias("revenue"), F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("sales"))

    persons = [
        F.struct(F.lit(subset).alias("subset"), F.count_if(F.col("firsts").bitwiseAND(1 << subset) != 0).alias("buyers"))
        for subset in range(2 ** len(TRAITS))]
    per_traits = _with_firsts(per_person).groupBy(*TRAITS).agg(*sums, F.array(*persons).alias("persons"))

    chosen = {trait: F.col("subset").bitwiseAND(_subset((trait,))) != 0 for trait in TRAITS}
    expanded = per_traits.withColumn("new", F.explode("persons")).select("*", "new.*")
    expanded = expanded.withColumns({trait: F.when(chosen[trait], F.col(trait)) for trait in TRAITS})
    groups = expanded.groupBy("subset", *TRAITS).agg(*sums, F.sum("buyers").alias("buyers"))
    return groups.select(
        F.concat_ws(",", *(F.when(chosen[trait], trait) for trait in TRAITS)).alias("grouped_by"), *TRAITS,
        F.col("revenue").cast("decimal(20,2)").cast("double").alias("revenue"), "units", "sales", "buyers")
