"""Near duplicates by the Jaccard similarity of word shingles, without losing a link.

Two texts are linked when their shingle sets overlap in at least 80 % of their
union. Equal sets are one node of the link graph, so copies cost one row. The
join treats nodes by size:

* Small (light) sets list all subsets of the size that a partner must share.
  Two sets with such a subset in common are linked, with no further check.
* Large (heavy) sets are posted in inverted lists under the first shingles of
  a common order in which frequent shingles come last. Linked sets share
  several of these, so nodes that meet others too rarely are left out, and the
  remaining lists are scanned for pairs whose sets are then compared exactly.

The boundary is the largest size whose subsets cost less than its postings.

Only the components are asked for, so a list needs no pair within one
component. Passages that the same texts share give many lists of the same nodes,
which are merged into one. While the lists hold many more pairs than entries,
every member is compared with a few pivots per list only, and members that turn
out linked count as one from then on. A group of near copies thus costs a few
comparisons per member and not per pair.

Every set carries a signature: the parity of its number of shingles in each of
1,024 classes. Signatures differ in no more bits than the sets differ in shingles,
so most pairs that are no link are ruled out while lists are joined, before any
set is looked up. Sets of many shingles have a second signature with more classes,
which is compared once per pair, before the sets themselves are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.components import stars
from starloom.llm.shingles import shingle_sets
from starloom.llm.storage import bound_batches, materialise, only_ids

# Similarity as a fraction: overlap >= 4/5 of the union.
TOP, BOTTOM = 4, 5
# Shingles gathered before their counts are handed on, and the count from which
# a shingle is frequent in such a batch.
COUNTED_SHINGLES = 4_000_000
FREQUENT = 3
# Frequent shingles that the common order moves to its end (8 bytes each).
ORDERED_LAST = 262_144
# Cost of comparing two sets, in list entries.
COMPARISON = 16
# Pairs per list entry up to which lists are scanned in full.
PAIRS_PER_ENTRY = 8
# Roles of a posting: its shingle is not among the frequent ones, or it is.
RARE, OFTEN = 0, -1
# Pivots of a list in one round. Rounds cost several jobs each, so there are few.
PIVOTS = 4
PIVOT_ROUNDS = 2
# A set's signature: parity bits, 64 in a number.
SIGNATURE = [f"bits{i}" for i in range(16)]
# Sets from this size on fill their signature, and have a second one of so many bits.
LONG, LONG_BITS = 1_024, 8_192


def least_overlap(a: int, b: int) -> int:
    """Shared shingles that link sets of sizes ``a`` and ``b``."""
    return -(-TOP * (a + b) // (TOP + BOTTOM))


def _partner_sizes(size: int) -> range:
    return range(-(-TOP * size // BOTTOM), size * BOTTOM // TOP + 1)


def _shared_at_least(size: int) -> int:
    """How many of its first shingles a set has in common with any linked set."""
    return max(1, size // 20)


def _posted(size: int) -> int:
    """How many first shingles are posted, so that linked sets share that many."""
    return min(size, size - -(-TOP * size // BOTTOM) + _shared_at_least(size))


def _subset_count(size: int) -> int:
    return sum(comb(size, least_overlap(*sorted((size, p)))) for p in _partner_sizes(size) if least_overlap(*sorted((size, p))) <= min(size, p))


def light_boundary(largest: int = 64) -> int:
    """The largest size for which listing subsets costs less than scanning lists."""
    boundary = 0
    while boundary < largest and _subset_count(boundary + 1) <= _posted(boundary + 1) * COMPARISON:
        boundary += 1
    return boundary


def _node(shingles: np.ndarray) -> int:
    """A set's own 63-bit number."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little") >> 1


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = shingle_sets(batch.column(1).to_pylist())
        nodes = [_node(s) if len(s) else None for s in sets]
        columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node"])


def _count_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that repeat within a few million of them, with their counts."""

    def frequent(found: np.ndarray) -> pa.RecordBatch:
        found.sort()
        # Only what repeats often enough is copied and counted.
        shingles = np.unique(found[FREQUENT - 1 :][found[FREQUENT - 1 :] == found[: len(found) - FREQUENT + 1]])
        counts = np.searchsorted(found, shingles, side="right") - np.searchsorted(found, shingles)
        return pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(counts.astype(np.int64))], ["shingle", "n"])

    # One array for all of a task's shingles, filled and sorted in place.
    gathered = np.empty(COUNTED_SHINGLES, np.uint64)
    size = 0
    for batch in batches:
        for shingles in shingle_sets(batch.column(0).to_pylist()):
            while len(shingles):
                part = shingles[: len(gathered) - size]
                gathered[size : size + len(part)] = part
                size += len(part)
                shingles = shingles[len(part) :]
                if size == len(gathered):
                    yield frequent(gathered)
                    size = 0
    if size:
        yield frequent(gathered[:size])


def _post(last: np.ndarray, ranks: np.ndarray, boundary: int):
    """Function that yields the keys of each document's set: subsets and postings."""

    def keys(shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        size = len(shingles)
        if size <= boundary:
            # A subset key is kept apart by the two sizes it links. Role 1 marks
            # the smaller size: its members and those of the larger are linked.
            for partner in _partner_sizes(size):
                low, high = sorted((size, partner))
                shared = least_overlap(low, high)
                if shared > low or high > boundary:
                    continue
                subsets = [hashlib.blake2b(np.array([low, high, *c], np.uint64).tobytes(), digest_size=8).digest()
                           for c in combinations(shingles.tolist(), shared)]
                yield np.frombuffer(b"".join(subsets), np.int64), 1 if size == low else 2
        if size * BOTTOM > boundary * TOP:
            rank = np.zeros(size, np.int64)
            if len(last):
                at = np.minimum(np.searchsorted(last, shingles), len(last) - 1)
                rank = np.where(last[at] == shingles, ranks[at], 0)
            order = np.lexsort((shingles, rank))[: _posted(size)]
            often = rank[order] > 0
            yield shingles[order[~often]].view(np.int64), RARE
            yield shingles[order[often]].view(np.int64), OFTEN

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, nodes, sizes, roles = [], [], [], []
            for shingles in shingle_sets(batch.column(0).to_pylist()):
                if not len(shingles):
                    continue
                node = _node(shingles)
                for values, role in keys(shingles):
                    found.append(values)
                    nodes.append(np.full(len(values), node))
                    sizes.append(np.full(len(values), len(shingles), np.int32))
                    roles.append(np.full(len(values), role, np.int8))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in (found, nodes, sizes, roles)], ["key", "node", "size", "role"])

    return post


def signature(shingles: np.ndarray, bits: int = 64 * len(SIGNATURE)) -> np.ndarray:
    """The parity of the number of shingles in each of ``bits`` classes (a power of two), 64 in a number."""
    counts = np.bincount((shingles >> np.uint64(65 - bits.bit_length())).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _set_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s for s in shingle_sets(batch.column(0).to_pylist()) if len(s)]
        values = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
        bits = np.array([signature(s) for s in sets], np.int64).reshape(-1, len(SIGNATURE))
        long = pa.array([signature(s, LONG_BITS) if len(s) >= LONG else None for s in sets], pa.list_(pa.int64()))
        sizes = pa.array([len(s) for s in sets], pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array([_node(s) for s in sets], pa.int64()), sizes, values, long, *map(pa.array, bits.T.copy())],
            ["node", "size", "shingles", "long_bits", *SIGNATURE])


def _close(differing: Column, size: Column, other: Column) -> Column:
    """Whether sets that differ in at least so many shingles can be linked."""
    # Linked sets share TOP / (TOP + BOTTOM) of their sizes' sum; the rest, on both sides, differs.
    return differing * (TOP + BOTTOM) <= (size + other) * (BOTTOM - TOP)


def _may_link() -> Column:
    """Whether sizes and signatures of ``size`` and ``other_size`` allow a link."""
    size, other = F.col("size"), F.col("other_size")
    differing = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in SIGNATURE), F.lit(0))
    return (size * BOTTOM >= other * TOP) & (other * BOTTOM >= size * TOP) & _close(differing, size, other)


def _with_both(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """The pairs with ``columns`` of both sets, those of ``b`` named ``other_…``.

    ``pairs`` is a written table. It is far smaller than ``sets``, so only what belongs
    to a pair is moved, and not every set.
    """
    left = pairs.join(sets.select(F.col("node").alias("a"), *columns), "a")
    right = pairs.join(sets.select(F.col("node").alias("b"), *(F.col(c).alias(f"other_{c}") for c in columns)), "b")
    return left.join(right, ["a", "b"])


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    pairs = materialise(pairs)
    long = _with_both(pairs, sets.where("long_bits IS NOT NULL"), "size", "long_bits")
    differing = F.aggregate(F.zip_with("long_bits", "other_long_bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    apart = materialise(long.where(~_close(differing, F.col("size"), F.col("other_size"))).select("a", "b"))
    both = _with_both(materialise(pairs.join(apart, ["a", "b"], "left_anti")), sets, "shingles")
    shared = F.size(F.array_intersect("shingles", "other_shingles"))
    return both.where(shared * (TOP + BOTTOM) >= (F.size("shingles") + F.size("other_shingles")) * TOP).select("a", "b")


def _light_links(keys: DataFrame) -> DataFrame:
    """Links of small sets: all members of a subset with its smallest member of the lower size."""
    pivots = keys.groupBy("key").agg(
        F.min(F.when(F.col("role") == 1, F.col("node"))).alias("pivot"), F.min("node").alias("low"), F.max("node").alias("high"),
    ).where("pivot IS NOT NULL AND low < high").select("key", "pivot")
    return keys.join(pivots, "key").where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()


def _merged_lists(entries: DataFrame) -> DataFrame:
    """``entries`` with one list for all lists of the same nodes, and their number as ``weight``.

    Lists are the same if four sums of 32-bit hashes of their nodes are, 128 bits in all.
    """
    hashes = [F.xxhash64("node"), F.xxhash64("node", F.lit(1))]
    halves = [half for h in hashes for half in (F.shiftrightunsigned(h, 32), h.bitwiseAND(2**32 - 1))]
    members = [f"members{i}" for i in range(len(halves))]
    lists = entries.groupBy("key").agg(*(F.sum(h).alias(m) for h, m in zip(halves, members, strict=True)))
    merged = lists.groupBy(*members).agg(F.min("key").alias("key"), F.count("*").alias("weight")).drop(*members)
    return entries.join(merged, "key")


def _lists(postings: DataFrame) -> DataFrame:
    """The postings, without repetitions, of lists with several nodes."""
    entry = ["key", "node", "size"]
    # Nearly all shingles are rare and in one text only. Their short lists are gathered in one
    # shuffle. Lists of frequent shingles can be long: they are reduced in every task first, and
    # a join can split them.
    by_key = Window.partitionBy("key")
    rare = postings.where(F.col("role") == RARE).select(
        *entry, F.min("node").over(by_key).alias("low"), F.max("node").over(by_key).alias("high")).where("low < high").select(*entry)
    often = postings.where(F.col("role") == OFTEN).select(*entry).distinct()
    lists = often.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("key")
    return rare.distinct().union(often.join(lists, "key").select(*entry))


def _shared_entries(postings: DataFrame) -> DataFrame:
    """Entries of merged lists with several nodes, of nodes that share enough of their lists."""
    entries = materialise(_merged_lists(materialise(_lists(postings))))
    smallest_partner = F.ceil(F.col("size") * TOP / BOTTOM)
    enough = F.greatest(F.lit(1), F.floor(smallest_partner / 20))
    busy = entries.groupBy("node", "size").agg(F.sum("weight").alias("n")).where(F.col("n") >= enough).select("node")
    return materialise(entries.join(busy, "node", "left_semi").drop("weight"))


def _with_component(nodes: DataFrame, found: DataFrame) -> DataFrame:
    return nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _join_heavy(entries: DataFrame, sets: DataFrame, found: DataFrame) -> DataFrame:
    """The components ``found``, extended by the links between nodes of the inverted lists."""
    others = [F.col(c).alias(f"other_{c}") for c in ["size", *SIGNATURE]]
    # At first every node counts for itself; the components found so far join in at the end of the round.
    current = materialise(entries.join(sets.select("node", *SIGNATURE), "node").withColumn("component", F.col("node")))
    before = None
    for turn in range(PIVOT_ROUNDS + 1):
        if turn:
            current = materialise(_with_component(current.drop("component", "n"), found))
        per_list = current.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key").agg(
            F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("same"), F.count("*").alias("parts"))
        open_lists = materialise(per_list.where("parts > 1").select("key", ((F.col("n") * F.col("n") - F.col("same")) / 2).alias("pairs"), "n"))
        total = open_lists.agg(F.coalesce(F.sum("pairs"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not total[0]:
            return found
        current = current.join(open_lists.select("key", "n"), "key")
        if total[0] <= PAIRS_PER_ENTRY * total[1] or turn == PIVOT_ROUNDS or (before and total[0] > before / 2):
            break  # few pairs are left, or pivots no longer join components
        before = total[0]
        # Other pivots in every round: the nodes with the smallest hashes.
        chosen = current.groupBy("key").agg(F.array(*(
            F.min(F.struct(F.xxhash64("node", F.lit(PIVOTS * turn + i)).alias("h"), F.col("node").alias("pivot")))
            for i in range(PIVOTS)
        )).alias("p")).select("key", F.inline("p")).drop("h").distinct()
        described = _with_component(sets.select("node", "size", *SIGNATURE), found) if turn else sets.withColumn("component", F.col("node"))
        pivots = chosen.join(described.select(F.col("node").alias("pivot"), F.col("component").alias("other"), *others), "pivot")
        pairs = current.join(pivots, "key").where((F.col("component") != F.col("other")) & _may_link()).select(
            F.greatest("node", "pivot").alias("a"), F.least("node", "pivot").alias("b")).distinct()
        found = stars(found.toDF("a", "b").union(_linked(pairs, sets)))
    # Texts with a common passage meet in many lists. In one order of all lists, a pair whose
    # previous lists are the same has met there already; its first common list always counts.
    current = materialise(current.withColumn("previous", F.lag("key").over(Window.partitionBy("node").orderBy("n", "key"))))
    other = current.select("key", F.col("node").alias("b"), F.col("component").alias("other"), F.col("previous").alias("other_previous"), *others)
    first = F.coalesce(F.col("previous") != F.col("other_previous"), F.lit(True))
    pairs = current.withColumnRenamed("node", "a").join(other, "key").where(
        (F.col("a") < F.col("b")) & (F.col("component") != F.col("other")) & first & _may_link()).select("a", "b").distinct()
    return stars(found.toDF("a", "b").union(_linked(pairs, sets)))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that links can reach. A text
    without words (or NULL) is linked with nothing and is its own component.
    Rows that repeat an id give a row each. A row without an id belongs to the
    component of an equal set, but links nothing itself. Other columns are ignored.
    """
    bound_batches(documents.sparkSession)
    rows = documents.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    described = materialise(rows.mapInArrow(_describe, f"doc_id {id_type}, n_shingles long, node long"))
    texts = rows.where("doc_id IS NOT NULL").select("text")
    frequent = texts.mapInArrow(_count_frequent, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(
        F.desc("n"), "shingle").limit(ORDERED_LAST).toArrow()
    last = frequent["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(last)
    boundary = light_boundary()
    keys = materialise(texts.mapInArrow(
        _post(last[order], frequent["n"].to_numpy()[order], boundary), "key long, node long, size int, role byte"))
    light = stars(_light_links(keys.where("role > 0")))
    entries = _shared_entries(keys.where("role <= 0"))
    # One document stands for each set that must be compared.
    members = described.join(entries.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    chosen = only_ids(rows, materialise(members.select("doc_id"))).select("text")
    sets = materialise(chosen.mapInArrow(_set_of, "node long, size int, shingles array<long>, long_bits array<long>, " + ", ".join(f"{c} long" for c in SIGNATURE)))
    found = _with_component(described.where("node IS NOT NULL"), _join_heavy(entries, sets, light))
    names = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(names, "component").select("doc_id", "n_shingles", "component_id").unionByName(
        described.where("node IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
