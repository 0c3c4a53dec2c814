"""Dimension rows that describe one entity, merged into one row with one id.

Rows belong together when they share a key, a text that the caller derives from
their columns; a row without a key (NULL) is an entity of its own. The entity's
id is the smallest id of its rows. A key that a third of all rows share collapses
in every task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import normal_form
from starloom.sources.tables import stored


def same_texts(*columns: str) -> Column:
    """A key for rows whose columns are equal up to letter case and spacing; NULL equals only NULL."""
    return F.sha2(F.to_json(F.array(*(normal_form(c) for c in columns))), 256)


def _keyed(rows: DataFrame, id_column: str, key: Column) -> DataFrame:
    """The rows with ``_key`` and ``_alone``, the id of a row without a key."""
    keyed = rows.withColumn("_key", key)
    return keyed.withColumn("_alone", F.when(F.col("_key").isNull(), F.col(id_column)))


def settled(rows: DataFrame, id_column: str, key: Column) -> DataFrame:
    """One row per entity, every column with the latest value that is known.

    ``entity_id`` and ``id_count``, the number of the entity's rows, come before the
    other columns. Each of these takes its value from the row with the greatest id
    among those where it is not NULL, so columns can come from different rows.
    """
    others = [c for c in rows.columns if c != id_column]
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct(id_column, F.col(c).alias("value"))))["value"].alias(c) for c in others]
    entities = _keyed(rows, id_column, key).groupBy("_key", "_alone").agg(
        F.min(id_column).alias("entity_id"), F.count(F.lit(1)).alias("id_count"), *latest)
    return entities.select("entity_id", "id_count", *others)


def entity_ids(rows: DataFrame, id_column: str, key: Column, *kept: str) -> DataFrame:
    """The id of every row with its ``entity_id``, and the columns ``kept``."""
    ids = _keyed(rows, id_column, key).select(id_column, *kept, "_key", "_alone")
    shared = ids.where(F.col("_alone").isNull()).groupBy("_key").agg(
        F.min(id_column).alias("entity_id"), F.count(F.lit(1)).alias("n"))
    # Only keys with several ids need a look-up; they are few next to all ids.
    entities = stored(shared.where("n > 1").drop("n"))
    return ids.join(entities, "_key", "left").select(id_column, F.coalesce("entity_id", id_column).alias("entity_id"), *kept)
