"""Products that the same persons buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.persons import person_ids
from starloom.sources.tables import stored


def bought_together(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Ordered pairs of product names that at least two persons have both bought.

    ``confidence`` is the share of the buyers of ``product_name`` who also bought
    ``other_name``; ``lift`` compares that with the share among all buyers. How often
    a person bought a product does not matter. Sales without a known customer or
    product name take no part.

    Pairs are counted person by person, except for the person with the most
    products. That is the guest checkout in most shops, and it would pair nearly
    everything with everything. A pair needs a second buyer anyway, so that person is
    only added to the pairs that others bought.
    """
    sales = fact.select("customer_id", "product_id").distinct()
    names = products.where(F.col("name").isNotNull()).select("product_id", "name")
    baskets = stored(
        sales.join(names, "product_id").select("customer_id", "name").distinct()
        .join(person_ids(customers), "customer_id").select("person_id", "name").distinct())
    persons = baskets.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))
    # One row: the number of buyers and the one with the most products.
    buyers, widest = persons.agg(F.count(F.lit(1)), F.max_by("person_id", "n")).first()

    in_widest = F.col("person_id").eqNullSafe(F.lit(widest).cast("bigint"))
    # A name with a single buyer is in no pair. Numbers stand for the names until the end.
    sold = stored(
        baskets.groupBy("name").agg(F.count(F.lit(1)).alias("buyers"), F.max(in_widest).alias("in_widest"))
        .where("buyers > 1").withColumn("number", F.monotonically_increasing_id()))
    others = stored(baskets.where(~in_widest).join(sold.select("name", "number"), "name").select("person_id", "number"))
    pairs = others.withColumnRenamed("number", "a").join(others.withColumnRenamed("number", "b"), "person_id").where("a < b")
    counted = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))

    def side(name: str) -> DataFrame:
        return sold.select(F.col("number").alias(name), F.struct("name", "buyers", "in_widest").alias(f"_{name}"))

    both = counted.join(side("a"), "a").join(side("b"), "b").withColumn(
        "buyer_count", F.col("n") + (F.col("_a.in_widest") & F.col("_b.in_widest")).cast("int")).where("buyer_count > 1")
    lift = F.col("buyer_count") * F.lit(float(buyers)) / (F.col("_a.buyers") * F.col("_b.buyers"))
    directions = F.array(F.struct(F.col("_a").alias("one"), F.col("_b").alias("other")), F.struct(F.col("_b").alias("one"), F.col("_a").alias("other")))
    return both.select("buyer_count", lift.alias("lift"), F.explode(directions).alias("pair")).select(
        F.col("pair.one.name").alias("product_name"), F.col("pair.other.name").alias("other_name"), "buyer_count",
        (F.col("buyer_count") / F.col("pair.one.buyers")).alias("confidence"), "lift")
