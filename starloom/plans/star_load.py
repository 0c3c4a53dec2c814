"""Build the star schema from staging rows, check it, and write it.

The staging rows are read once. All that the star takes from them is typed and
written as one table of rows, which checks, dimensions and fact then read, each
only its own columns.

Order matters for readers of an operational store: the five dimensions are
written before the fact, so a sale never points at a dimension row that is
not there yet. Before anything is written, the staging rows are checked for
what the star's keys would reject (repeated or NULL sale keys, colliding
checksum keys), for references to records that do not exist, and for values
too long for their declared column. The violations are written, side by side,
as tables of their own next to the star; by default the load goes on, since
the star keeps every staging row, and ``on_violation="fail"`` stops it
instead.

Tables are written in waves (customer, seller and product dimensions; store
and supplier dimensions; the fact): the tables of a wave are written side by
side and committed together. A run is recorded in the store's commit log.
``resume=True`` continues the latest run that stopped before completing:
tables it already wrote are kept and only the rest are written, in the same
order.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators import checks
from starloom.operators.star import STAR_WRITE_ORDER, STAR_WRITE_WAVES, star_from_rows, star_rows
from starloom.sources.store import TableStore

log = logging.getLogger(__name__)

JOB = "build_star"

# The staging rows as the star needs them.
ROWS_TABLE = "star_rows"


class StarViolations(RuntimeError):
    """The staging rows break the star's declared constraints."""


def check_rows(rows: DataFrame) -> dict[str, DataFrame]:
    """The violation tables for typed rows, by name."""
    found = {
        "violations_primary_key": checks.primary_key_violations_in_rows(rows),
        "violations_foreign_key": checks.foreign_key_violations_in_rows(rows),
    }
    if "too_long" in rows.columns:
        too_long = rows.select("file_id", "id", F.explode("too_long").alias("v"))
        found["violations_column_length"] = too_long.select("file_id", "id", "v.*")
    return found


def build_star(
    staging: DataFrame,
    store: TableStore,
    table_columns: DataFrame | None = None,
    on_violation: str = "report",
    resume: bool = False,
    on_written: Callable[[str], None] | None = None,
    wide_keys: bool = False,
) -> dict[str, DataFrame]:
    """Write the star built from ``staging`` to ``store``; return its tables.

    ``on_written`` is called with each table name, in write order, right after
    its wave is committed, for progress reporting. ``wide_keys`` keys stores
    and suppliers by 60-bit keys instead of CRC-32.
    """
    if on_violation not in ("report", "fail"):
        raise ValueError("on_violation must be 'report' or 'fail'")
    run_id = store.open_run(JOB) if resume else None
    done = store.written_in_run(run_id) if run_id else set()
    if run_id is None:
        run_id = store.begin_run(JOB)

    if ROWS_TABLE not in done:
        lengths = {} if table_columns is None else {"too_long": checks.length_violations(staging.columns, table_columns)}
        store.write(ROWS_TABLE, star_rows(staging, wide_keys, **lengths), run_id=run_id, job=JOB)
    rows = store.read(ROWS_TABLE)
    found = check_rows(rows)
    pending = {name: df for name, df in found.items() if name not in done}
    store.write_all(pending, parallelism=len(pending) or 1, run_id=run_id, job=JOB)
    for name in found:
        count = store.read(name).count()
        if count:
            log.warning("%s: %d violations", name, count)
            if on_violation == "fail":
                raise StarViolations(f"{name}: {count} violations; see that table in {store.root}")

    frames = star_from_rows(rows)
    for wave in STAR_WRITE_WAVES:
        pending = [name for name in wave if name not in done]
        store.write_all({name: frames[name] for name in pending}, run_id=run_id, job=JOB)
        for name in pending:
            if on_written is not None:
                on_written(name)
    store.complete_run(run_id, JOB)
    return {name: store.read(name) for name in STAR_WRITE_ORDER}
