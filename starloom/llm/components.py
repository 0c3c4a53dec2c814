"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import materialise


def stars(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes but the smallest ones.

    ``edges`` has columns ``a`` and ``b``. Every step hooks all neighbours of a
    node to the smallest of them, first those above the node and then those
    below, which keeps the number of edges at most constant and needs about
    log(nodes) steps. A node with very many neighbours is a partial minimum
    in every task and a join that can be split. Steps end when the edges stay
    the same, told by their number and a 64-bit checksum.
    """
    current = materialise(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while (following := current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != state and following[0]:
        state = following
        both = current.union(current.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        current = materialise(large.join(lower, "a").select(F.explode(F.array(
            F.struct(F.col("a").alias("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
        )).alias("e")).select("e.*").where("a <> b").distinct())
    return current.toDF("node", "component")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes with edges."""
    found = stars(edges)
    return found.union(found.select("component", "component").distinct())
