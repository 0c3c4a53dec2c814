"""Placement of documents by a weighted hash tree of regions, racks and shards.

A document descends the tree. At every level each child draws an exponential
variate from a hash of the document and the child's name, divided by the
child's weight, and the smallest draw wins; a child is therefore chosen in
proportion to its weight. The draws of unchanged children stay the same, so a
change of weights moves documents only into or out of the subtrees whose
weights changed. A new shard joins as a region of its own and takes documents
from everywhere, but only into itself.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per block when slots are numbered.
BLOCK_ROWS = 200_000


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0


def site(shards: int, base: int = 8) -> list[Shard]:
    """``shards`` equal shards: the first ``base`` in regions of four and racks of
    two, each later one a region of its own."""
    first = [Shard(f"region{i // 4}", f"rack{i // 2}", i) for i in range(min(shards, base))]
    return first + [Shard(f"added{i}", f"added{i}", i) for i in range(base, shards)]


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential variate of rate ``weight`` for the document and the child."""
    steps = 1 << 52
    uniform = (F.pmod(F.xxhash64(key, F.lit(name)), F.lit(steps)) + 0.5) / float(steps)
    return -F.log(uniform) / weight


def _winner(key: Column, children: dict[str, tuple[float, Column]]) -> Column:
    """The value of the child with the smallest draw."""
    if len(children) == 1:
        return next(iter(children.values()))[1]
    draws = [F.struct(_draw(key, name, weight).alias("draw"), F.lit(i).alias("child"))
             for i, (name, (weight, _)) in enumerate(children.items())]
    chosen = F.least(*draws)["child"]
    values = [value for _, value in children.values()]
    return reduce(lambda rest, i: F.when(chosen == i, values[i]).otherwise(rest), range(len(values) - 1), values[-1])


def place(key: Column, tree: list[Shard]) -> Column:
    """The shard number of a document key."""
    regions: dict[str, dict[str, list[Shard]]] = defaultdict(lambda: defaultdict(list))
    for shard in tree:
        if not (shard.weight > 0 and math.isfinite(shard.weight)):
            raise ValueError(f"shard {shard.number} needs a positive weight")
        regions[shard.region][shard.rack].append(shard)
    top = {}
    for region, racks in regions.items():
        below = {}
        for rack, shards in racks.items():
            leaves = {f"{region}/{rack}/{s.number}": (s.weight, F.lit(s.number)) for s in shards}
            below[f"{region}/{rack}"] = (sum(s.weight for s in shards), _winner(key, leaves))
        top[region] = (sum(w for w, _ in below.values()), _winner(key, below))
    return _winner(key, top)


def shard_documents(documents: DataFrame, tree: list[Shard], grown: list[Shard]) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard`` of every row.

    ``size`` is the UTF-8 length of the text plus one (one for a NULL text) and
    ``text_crc32`` the unsigned checksum of its bytes (0 for NULL or empty
    texts). ``slot`` numbers the rows of a shard from 0 without gaps. ``grown_shard``
    is the shard under the tree ``grown``. Only ``doc_id`` decides the place: rows
    that repeat an id, or have none, go to one shard each with a slot of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    # Identical rows are counted, numbered together and repeated at the end, so
    # a row that repeats without bound never gathers in one task.
    distinct = rows.groupBy("doc_id", "size", "text_crc32").agg(F.count("*").alias("copies")).select(
        "*", place(F.col("doc_id"), tree).cast("int").alias("shard"),
        place(F.col("doc_id"), grown).cast("int").alias("grown_shard"),
    )
    blocks = documents.count() // BLOCK_ROWS + 1
    placed = distinct.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(blocks)))
    in_block = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    blocks_before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "block").agg(F.sum("copies").alias("rows")).select(
        "shard", "block", F.coalesce(F.sum("rows").over(blocks_before), F.lit(0)).alias("offset"),
    )
    first = F.col("offset") + F.coalesce("before", F.lit(0))
    return placed.withColumn("before", F.sum("copies").over(before)).join(offsets, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard",
        F.explode(F.sequence(first, first + F.col("copies") - 1)).alias("slot"), "grown_shard",
    )
