"""Merge newly delivered export files into an existing star, file by file.

The export file is the unit of delivery, so it is the unit of replacement:
every star table keeps, for each row, the number of the file it came from,
and each merge writes its rows as a new batch partitioned by file. A file
delivered again is served from its newest batch; files not in the batch are
not rewritten. Merging the same batch twice leaves every table as it was.

Dimensions are stored one row per (file, key). A record key
``file_id * 1000 + id`` can only occur in two files through an id outside
1..999 (files with more than 1,000 records run into the next file's keys), so
reading the current star deduplicates just the keys that such rows carry; all
other rows pass through a broadcast anti-join without being shuffled. The
result keeps one row per key, as a full build does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.star import (
    DIMENSION_KEYS,
    FIXED_DIMENSIONS,
    STAR_WRITE_ORDER,
    build_star_frames,
    dedup_by_key,
)
from starloom.sources.store import TableStore


def merge_star(staging: DataFrame, store: TableStore, batch: int | None = None) -> int:
    """Merge the staging rows of a delivery into the star; return the batch id.

    All six tables are written first, side by side, and stay invisible; then
    one ledger append makes the delivery current everywhere at once, so no
    reader sees a sale before its dimensions, and a merge that dies half-way
    leaves the star as it was.
    """
    batch = batch if batch is not None else store.next_batch()
    frames = build_star_frames(staging, by_file=True)
    store.write_batches({name: frames[name] for name in STAR_WRITE_ORDER}, batch)
    store.commit_batch(batch, staging.select("file_id"))
    return batch


def _one_row_per_record_key(rows: DataFrame, key: str, stride: int = 1000) -> DataFrame:
    local_id = F.col(key) - F.col("file_id").cast("bigint") * stride
    spilled = rows.where(~((local_id >= 1) & (local_id < stride))).select(key).distinct()
    plain = rows.join(spilled, key, "left_anti").drop("file_id")
    shared = dedup_by_key(rows.join(spilled, key, "left_semi").drop("file_id"), key)
    return plain.unionByName(shared)


def current_star(store: TableStore, stride: int = 1000) -> dict[str, DataFrame]:
    """The star as merged so far: one fact row per current staging row."""
    star = {"fact_sales": store.read_current("fact_sales").drop("file_id")}
    for name, key in DIMENSION_KEYS.items():
        rows = store.read_current(name)
        if name in FIXED_DIMENSIONS:
            star[name] = dedup_by_key(rows.drop("file_id"), key, few_values=True)
        else:
            star[name] = _one_row_per_record_key(rows, key, stride)
    return star
