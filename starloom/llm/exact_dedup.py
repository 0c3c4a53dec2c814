"""Exact duplicates through a cuckoo-filter index of text digests.

Texts are equal when they are identical after lower-casing A-Z. Each scan task
digests its texts and gathers the copies of every batch in one row, so a text
that repeats on a third of all rows is a few rows when it is shuffled. The
digests are dealt into buckets. A bucket keeps the digests of live texts with
their contents' keys, and a cuckoo filter of 16-bit fingerprints says where to
look: a miss proves a text new, a hit is verified against the stored SHA-256.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import bound_batches, materialise

_NONE = np.iinfo(np.int64).min


class CuckooIndex:
    """Live digests with their largest id and number of copies.

    A digest is 32 bytes, given as a row of four unsigned 64-bit integers. Its
    fingerprint lies in one of two buckets of four slots, next to the number
    of the stored row. When no slot is found after ``MAX_KICKS`` moves, the
    table doubles and is filled again from the stored digests.
    """

    SLOTS = 4
    MAX_KICKS = 200

    def __init__(self, buckets: int = 1024):
        self.digests = np.zeros((0, 4), np.uint64)
        self.keep = np.zeros(0, np.int64)
        self.copies = np.zeros(0, np.int64)
        self._empty(buckets)

    def _empty(self, buckets: int) -> None:
        self._mask = np.int64(buckets - 1)
        self._prints = np.zeros((buckets, self.SLOTS), np.uint16)
        self._rows = np.full((buckets, self.SLOTS), -1, np.int64)

    def _places(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = (digests[:, 0] & np.uint64(0xFFFF)).astype(np.uint16)
        prints = np.maximum(prints, 1)
        first = (digests[:, 1] >> np.uint64(1)).astype(np.int64) & self._mask
        return prints, first, self._other(first, prints)

    def _other(self, bucket, prints):
        return bucket ^ ((np.asarray(prints).astype(np.int64) * 0x5BD1E995) & self._mask)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The stored row of each digest, or -1."""
        prints, first, second = self._places(digests)
        found = np.full(len(digests), -1, np.int64)
        for bucket in (first, second):
            for slot in range(self.SLOTS):
                hit = np.flatnonzero((self._prints[bucket, slot] == prints) & (found < 0))
                rows = self._rows[bucket[hit], slot]
                same = (self.digests[rows] == digests[hit]).all(axis=1)
                found[hit[same]] = rows[same]
        return found

    def add(self, digests: np.ndarray, keep: np.ndarray, copies: np.ndarray) -> None:
        """Count copies of texts; the digests of one call are distinct."""
        found = self.find(digests)
        old, new = found >= 0, np.flatnonzero(found < 0)
        np.maximum.at(self.keep, found[old], keep[old])
        np.add.at(self.copies, found[old], copies[old])
        start = len(self.digests)
        self.digests = np.concatenate([self.digests, digests[new]])
        self.keep = np.concatenate([self.keep, keep[new]])
        self.copies = np.concatenate([self.copies, copies[new]])
        self._insert(np.arange(start, len(self.digests)))

    def remove(self, digests: np.ndarray, copies: np.ndarray) -> None:
        """Take back copies of texts; a digest without copies leaves the filter."""
        found = self.find(digests)
        known = found >= 0
        self.copies[found[known]] -= copies[known]
        gone = found[known][self.copies[found[known]] <= 0]
        _, first, second = self._places(self.digests[gone])
        for bucket in (first, second):
            for slot in range(self.SLOTS):
                here = self._rows[bucket, slot] == gone
                self._prints[bucket[here], slot] = 0
                self._rows[bucket[here], slot] = -1

    def live(self) -> np.ndarray:
        """The stored rows that still have copies."""
        return np.flatnonzero(self.copies > 0)

    def _insert(self, rows: np.ndarray) -> None:
        if len(self.digests) > 0.85 * self._prints.size:
            return self._grow()
        prints, *places = self._places(self.digests[rows])
        for side in range(2):
            for slot in range(self.SLOTS):
                bucket = places[side]
                free = np.flatnonzero(self._prints[bucket, slot] == 0)
                _, one_each = np.unique(bucket[free], return_index=True)
                put = free[one_each]
                self._prints[bucket[put], slot] = prints[put]
                self._rows[bucket[put], slot] = rows[put]
                left = np.ones(len(rows), bool)
                left[put] = False
                rows, prints, places = rows[left], prints[left], [p[left] for p in places]
        second = places[1]
        for row, fingerprint, at in zip(rows, prints, second, strict=True):
            for kick in range(self.MAX_KICKS):
                free = np.flatnonzero(self._prints[at] == 0)
                slot = free[0] if len(free) else kick % self.SLOTS
                fingerprint, self._prints[at, slot] = self._prints[at, slot], fingerprint
                row, self._rows[at, slot] = self._rows[at, slot], row
                if len(free):
                    break
                at = self._other(at, fingerprint)
            else:
                return self._grow()
        return None

    def _grow(self) -> None:
        live = self.live()
        self.digests, self.keep, self.copies = self.digests[live], self.keep[live], self.copies[live]
        buckets = 2 * len(self._prints)
        while len(live) > 0.6 * self.SLOTS * buckets:
            buckets *= 2
        self._empty(buckets)
        self._insert(np.arange(len(live)))


def _as_words(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


def _gather_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of a batch, with the ids that carry it."""
    for batch in batches:
        # Lower-casing bytes changes A-Z only.
        digests = [hashlib.sha256((t or "").encode().lower()).digest() for t in batch.column(1).to_pylist()]
        table = pa.table({"digest": pa.array(digests, pa.binary()), "id": pc.cast(batch.column(0), pa.int64())})
        copies = table.group_by("digest").aggregate([("id", "list"), ("id", "max")])
        columns = [copies["digest"], copies["id_list"], copies["id_max"]]
        yield from pa.table(columns, ["digest", "ids", "keep_id"]).to_batches()


def _index_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The live texts of one bucket, from the gathered rows of all scan tasks."""
    index = CuckooIndex()
    for batch in batches:
        table = pa.Table.from_batches([batch]).group_by("digest").aggregate([("keep_id", "max"), ("copies", "sum")])
        index.add(
            _as_words(table["digest"]), pc.fill_null(table["keep_id_max"], int(_NONE)).to_numpy(),
            table["copies_sum"].to_numpy(),
        )
    live = index.live()
    for start in range(0, len(live), 50_000):
        rows = live[start : start + 50_000]
        keep = index.keep[rows]
        yield pa.RecordBatch.from_arrays([
            pa.array([d.tobytes() for d in index.digests[rows]], pa.binary()),
            pa.array(keep, pa.int64(), mask=keep == _NONE), pa.array(index.copies[rows], pa.int64()),
        ], ["digest", "keep_id", "group_size"])


def exact_copies(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row.

    Of equal texts the row with the largest ``doc_id`` stays. NULL and empty
    texts are equal to each other. Rows that repeat an id with the same text
    count in ``group_size`` and are kept or dropped together. A row without an
    id gives way to one that has one; if all ids of a group are NULL, its
    rows stay. ``doc_id`` is an integer; other columns are ignored.
    """
    bound_batches(documents.sparkSession)
    gathered = materialise(documents.select("doc_id", "text").mapInArrow(
        _gather_copies, "digest binary, ids array<long>, keep_id long"))
    arrivals = gathered.select("digest", "keep_id", F.size("ids").cast("long").alias("copies"))
    texts = arrivals.repartition("digest").mapInArrow(
        _index_bucket, "digest binary, keep_id long, group_size long")
    return gathered.select("digest", "ids").join(texts, "digest").select(
        F.explode("ids").alias("doc_id"), "keep_id", "group_size", F.lower(F.hex("digest")).alias("text_sha256"),
    ).select(
        "doc_id", "keep_id", "group_size",
        (F.col("keep_id").isNull() | F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False))).alias("kept"),
        "text_sha256",
    )
