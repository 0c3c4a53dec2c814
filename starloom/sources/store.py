"""A folder of Parquet tables with atomic replacement and a commit log.

Writing a table never touches what readers see until the write is complete:
every write goes to a new snapshot folder ``<root>/<table>/v<version>``, and
only after Spark has committed it is a row appended to the commit log
``<root>/_log``. Readers take the table's latest logged snapshot. A job that
dies half-way therefore leaves the previous contents in place, and nothing is
ever deleted: replacing a table means logging a newer snapshot. Old snapshots
stay for audit and can be removed by a retention job of the operator's choice.

Tables loaded file by file (the star built incrementally from export files)
use ``write_batch``: rows keep the number of the export file they came from,
each delivery batch is stored under its own folder, and a file ledger records
which batch holds the current rows of each file; appending to the ledger
commits a delivery in all tables at once. Re-delivering a file
makes its newest batch current; the rows of other files are not rewritten.

A table can also grow: ``append`` adds a folder of rows to the current snapshot
and rewrites nothing, and ``write_changes`` adds a folder of new, changed and
removed rows that readers merge by key (``read_keyed``). ``compact`` merges the
small files that many appends leave.

Every ``LOG_CHECKPOINT`` commits the log is written once more as one file with
the names of the log files it covers. A reader opens the newest of these
checkpoints and the log files that it does not cover, so opening a store takes a
handful of small files after any number of commits, and commits of writers that
do not know of a checkpoint are never missed.

The commit log also records runs: a job that writes several tables can mark
each table as written within a run and mark the run complete, so a restarted
job finds the tables its stopped run already wrote.
"""

from __future__ import annotations

import threading
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("event", T.StringType(), False),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("job", T.StringType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("batch", T.LongType(), True),
    ]
)

BATCH_COLUMN = "load_batch"

# Commits after which the log is summed up in one file.
LOG_CHECKPOINT = 20
# Rows are gathered in files of about this size when small files are merged. One task
# writes a file, and one reads it: of wide rows of text, which compress well, it holds
# about half a million.
FILE_BYTES = 32 * 1024 * 1024
# Folders of changes after which a table is written anew without them.
CHANGES_KEPT = 10

REMOVED = "_removed"
_CHANGE = "_change"


def _version() -> int:
    return time.time_ns()


class TableStore:
    """Parquet tables under ``root``; see the module documentation."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: list[dict] | None = None
        self._commits = 0
        # Appends to the log folder must not overlap: two jobs committing into
        # one output folder at once would clash in the output committer.
        self._log_lock = threading.Lock()

    # The commit log ------------------------------------------------------------------

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_log"

    def _log_files(self, path: str) -> list[str]:
        """The names of the log's files, oldest folder first; none is opened for this."""
        try:
            return sorted(self.spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(path).inputFiles())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def files_to_open(self, logged: list[str] | None = None) -> list[str]:
        """The files that hold the log, or its part ``logged``: the newest checkpoint and all that it does not cover."""
        newest = self._log_files(self._checkpoint_path)[-1:]
        covered = set()
        if newest:
            rows = self.spark.read.schema(LOG_SCHEMA).parquet(*newest).where(F.col("event") == "covered")
            covered = {r["location"] for r in rows.select("location").collect()}
        logged = self._log_files(self._log_path) if logged is None else logged
        return newest + [f for f in logged if f.rpartition("/")[2] not in covered]

    @property
    def _checkpoint_path(self) -> str:
        return f"{self.root}/_log_checkpoints"

    def log(self, logged: list[str] | None = None) -> DataFrame:
        """The commit log as a DataFrame (empty before the first commit)."""
        files = self.files_to_open(logged)
        if not files:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(*files).where(F.col("event") != "covered")

    def _entries(self) -> list[dict]:
        # The log holds one small row per commit; it is read once per store
        # object and then kept current by this object's own appends.
        if self._cache is None:
            self._cache = [r.asDict() for r in self.log().collect()]
            self._cache.sort(key=lambda e: e["seq"])
        return self._cache

    def _checkpoint_log(self) -> None:
        """Sum up the log as it is stored now, commits of other writers included."""
        files = self._log_files(self._log_path)
        covered = [(0, "covered", None, None, None, f.rpartition("/")[2], None) for f in files]
        path = f"{self._checkpoint_path}/v{_version():020d}"
        self.log(files).union(self.spark.createDataFrame(covered, LOG_SCHEMA)).coalesce(1).write.parquet(path)

    def _append_log(self, **fields) -> None:
        self._append_log_rows([fields])

    def _append_log_rows(self, entries: list[dict]) -> None:
        """Append log rows in one commit: all of them become visible, or none."""
        with self._log_lock:
            rows = []
            for fields in entries:
                row = {f.name: fields.get(f.name) for f in LOG_SCHEMA.fields}
                row["seq"] = _version()
                rows.append(row)
            cache = self._entries()
            self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
                self._log_path
            )
            cache.extend(rows)
            self._commits += 1
            if self._commits % LOG_CHECKPOINT == 0:
                self._checkpoint_log()

    # Whole tables ----------------------------------------------------------------------

    def write(
        self,
        table: str,
        df: DataFrame,
        sort_by: list[str] | None = None,
        run_id: str | None = None,
        job: str | None = None,
    ) -> str:
        """Write ``df`` as the new contents of ``table``; return its location.

        With ``sort_by`` the rows are range-partitioned and sorted, so the
        files follow the key order and Parquet min/max statistics let readers
        skip row groups by the leading key.
        """
        location = self._write_snapshot(table, df, sort_by)
        self._append_log(event="table", run_id=run_id, job=job, table_name=table, location=location)
        return location

    def _write_snapshot(self, table: str, df: DataFrame, sort_by: list[str] | None) -> str:
        location = f"{self.root}/{table}/v{_version():020d}-{uuid.uuid4().hex[:8]}"
        if sort_by:
            # The row hash lets the rows of one key, however many, go to several files.
            df = df.orderBy(*sort_by, F.xxhash64(*df.columns))
        df.write.mode("errorifexists").parquet(location)
        return location

    def write_all(
        self,
        tables: dict[str, DataFrame],
        sort_by: dict[str, list[str]] | None = None,
        parallelism: int = 4,
        run_id: str | None = None,
        job: str | None = None,
    ) -> None:
        """Write independent tables, up to ``parallelism`` Spark jobs at a time.

        The jobs overlap, which keeps the cluster busy when single tables are
        small; the tables are then committed together in one log append, so
        readers see all of them replaced or none.
        """
        if not tables:
            return
        sort_by = sort_by or {}
        names = list(tables)

        def one(name: str) -> str:
            return self._write_snapshot(name, tables[name], sort_by.get(name))

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            locations = list(pool.map(one, names))
        self._append_log_rows(
            [
                {"event": "table", "run_id": run_id, "job": job, "table_name": n, "location": loc}
                for n, loc in zip(names, locations)
            ]
        )

    def locations(self, table: str) -> list[str]:
        """The folders of the table's current rows: its latest snapshot and what was appended since."""
        found: list[str] = []
        merged: dict[str, set[str]] = {}
        for e in self._entries():
            if e["table_name"] != table:
                continue
            if e["event"] == "table":
                found = [e["location"]]
            elif e["event"] == "append":
                found.append(e["location"])
            elif e["event"] == "merged":
                merged.setdefault(e["run_id"], set()).add(e["location"])
            elif e["event"] == "compacted" and merged[e["run_id"]] <= set(found):
                # Otherwise the table was replaced or compacted by someone else meanwhile.
                found = [e["location"], *(f for f in found if f not in merged[e["run_id"]])]
        return found

    def exists(self, table: str) -> bool:
        return bool(self.locations(table))

    def read(self, table: str) -> DataFrame:
        locations = self.locations(table)
        if not locations:
            raise KeyError(f"table {table!r} has not been written to {self.root}")
        return self.spark.read.parquet(*locations)

    # Tables that grow or change -----------------------------------------------------------

    def append(self, table: str, df: DataFrame) -> str:
        """Add the rows of ``df`` to ``table``, which need not exist; its earlier files stay as they are."""
        location = self._write_snapshot(table, df, None)
        self._append_log(event="append", table_name=table, location=location)
        return location

    def compact(self, table: str, file_bytes: int = FILE_BYTES) -> bool:
        """Merge the table's small files into files of up to ``file_bytes``; return whether there were any.

        Folders of large files stay as they are, so the work follows what was appended
        since the last time. The rows become current in one commit that names the
        folders it replaces: rows appended meanwhile stay, a stopped compaction changes
        nothing, and whoever reads the old folders still finds them. The log is summed
        up too, so a reader opens few files after any number of appends.
        """
        session = self.spark.newSession()
        # A task reads small files up to this size together and writes them as one, without a shuffle.
        session.conf.set("spark.sql.files.maxPartitionBytes", str(file_bytes))
        session.conf.set("spark.sql.files.openCostInBytes", "0")
        session.conf.set("spark.sql.files.minPartitionNum", "1")
        small = self._small_folders(table, file_bytes)
        if small:
            run_id = uuid.uuid4().hex
            location = self._write_snapshot(table, session.read.parquet(*small), None)
            self._append_log_rows([
                *({"event": "merged", "run_id": run_id, "table_name": table, "location": f} for f in small),
                {"event": "compacted", "run_id": run_id, "table_name": table, "location": location}])
        self._checkpoint_log()
        return bool(small)

    def _small_folders(self, table: str, file_bytes: int) -> list[str]:
        """The folders of small files, if together these would fill fewer files."""
        folders = self.locations(table)
        # The files' names and lengths only; nothing is read of what they hold.
        files = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folders)
        folder = F.element_at(F.split("path", "/"), -2)
        held = files.groupBy(folder.alias("folder")).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
        small = {r["folder"]: r for r in held.where(F.col("bytes") < F.col("files") * F.lit(file_bytes / 2)).collect()}
        needed = max(1, -(-sum(r["bytes"] for r in small.values()) // file_bytes))
        if sum(r["files"] for r in small.values()) <= needed:
            return []
        return [f for f in folders if f.rpartition("/")[2] in small]

    def write_changes(self, changes: dict[str, DataFrame], parallelism: int = 4) -> None:
        """Add new, changed and removed rows to several tables, in one commit.

        The rows have the table's columns and ``REMOVED``, true for a key that is
        gone. The tables' earlier files stay as they are; read them with ``read_keyed``.
        """
        change = _version()

        def one(name: str) -> str:
            return self._write_snapshot(name, changes[name].withColumn(_CHANGE, F.lit(change)), None)

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            locations = list(pool.map(one, changes))
        self._append_log_rows(
            [{"event": "change", "table_name": n, "location": loc} for n, loc in zip(changes, locations)]
        )

    def _changes(self, table: str) -> list[str]:
        found: list[str] = []
        for e in self._entries():
            if e["table_name"] == table and e["event"] in ("table", "change"):
                found = [*found, e["location"]] if e["event"] == "change" else []
        return found

    def read_keyed(self, table: str, keys: list[str]) -> DataFrame:
        """The current rows of a table with changes, one per key; NULL is a key like any other.

        Of several changes of a key the latest counts. The changes are few next to
        the table, which is read once and not shuffled while they are small enough
        to broadcast.
        """
        rows, changes = self.read(table), self._changes(table)
        if not changes:
            return rows
        newest = self.spark.read.parquet(*changes)
        if len(changes) > 1:
            others = F.struct(*(c for c in newest.columns if c not in keys))
            newest = newest.groupBy(*keys).agg(F.max_by(others, _CHANGE).alias("_latest")).select(*keys, "_latest.*")
        renamed = newest.select(*(F.col(k).alias(f"_changed_{k}") for k in keys))
        same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_changed_{k}")) for k in keys))
        kept = rows.join(renamed, same, "left_anti")
        return kept.unionByName(newest.where(~F.col(REMOVED)).select(*rows.columns))

    def merge_changes(self, tables: dict[str, list[str]], sort_by: dict[str, list[str]] | None = None) -> None:
        """Write tables that have gathered ``CHANGES_KEPT`` folders of changes anew, given their keys."""
        due = {name: keys for name, keys in tables.items() if len(self._changes(name)) >= CHANGES_KEPT}
        self.write_all({name: self.read_keyed(name, keys) for name, keys in due.items()}, sort_by)

    def tables(self) -> list[str]:
        return sorted({e["table_name"] for e in self._entries() if e["event"] in ("table", "append")})

    # Runs ------------------------------------------------------------------------------

    def begin_run(self, job: str) -> str:
        run_id = f"{_version():020d}-{uuid.uuid4().hex[:8]}"
        self._append_log(event="begin", run_id=run_id, job=job)
        return run_id

    def complete_run(self, run_id: str, job: str) -> None:
        self._append_log(event="complete", run_id=run_id, job=job)

    def open_run(self, job: str) -> str | None:
        """The latest run of ``job`` that began and never completed, if any."""
        runs = [e for e in self._entries() if e["job"] == job and e["event"] == "begin"]
        if not runs:
            return None
        latest = runs[-1]["run_id"]
        completed = any(
            e["event"] == "complete" and e["run_id"] == latest for e in self._entries()
        )
        return None if completed else latest

    def written_in_run(self, run_id: str) -> set[str]:
        return {
            e["table_name"]
            for e in self._entries()
            if e["event"] == "table" and e["run_id"] == run_id
        }

    # Tables loaded file by file -----------------------------------------------------------

    def next_batch(self) -> int:
        return _version()

    def write_batch(self, table: str, df: DataFrame, batch: int) -> None:
        """Write ``df`` as ``table``'s rows of a delivery batch.

        Each batch is one folder of a few large files; the rows keep their file
        number as a column rather than as a folder, since export files are small
        and numerous. The rows stay invisible until ``commit_batch``.
        """
        location = f"{self.root}/{table}/{BATCH_COLUMN}={batch}"
        df.write.mode("errorifexists").parquet(location)

    def write_batches(self, tables: dict[str, DataFrame], batch: int, parallelism: int = 6) -> None:
        """Write several tables' rows of one delivery batch, their jobs overlapping."""
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            list(pool.map(lambda name: self.write_batch(name, tables[name], batch), tables))

    def commit_batch(self, batch: int, files: DataFrame, file_column: str = "file_id") -> None:
        """Make ``batch`` current for every file in ``files``, in all tables at once.

        ``files`` lists the delivered files (one column, ``file_column``). They
        are appended to the store's file ledger ``<root>/_files``; a file whose
        rows vanished from one table in this delivery also hides its older rows
        there, since the ledger names the delivery, not the rows written.
        """
        (
            files.select(file_column)
            .distinct()
            .withColumn(BATCH_COLUMN, F.lit(batch).cast("bigint"))
            .write.mode("append")
            .parquet(self._ledger)
        )
        self._append_log(event="batch", batch=batch)

    @property
    def _ledger(self) -> str:
        return f"{self.root}/_files"

    def superseded(self, file_column: str = "file_id") -> DataFrame:
        """(batch, file) pairs whose rows a later delivery of the file replaced.

        Only re-delivered files appear here, so the set stays small next to the
        tables themselves.
        """
        ledger = self.spark.read.parquet(self._ledger)
        latest = ledger.groupBy(file_column).agg(F.max(BATCH_COLUMN).alias("_latest"))
        return (
            ledger.join(latest, file_column)
            .where(F.col(BATCH_COLUMN) < F.col("_latest"))
            .select(BATCH_COLUMN, file_column)
        )

    def read_current(self, table: str, file_column: str = "file_id") -> DataFrame:
        """The current rows of a file-by-file table, with their file column.

        Rows of uncommitted batches are left out by a semi-join with the
        committed batches, rows of replaced files by an anti-join with the small
        superseded set; adaptive execution broadcasts both, so the table itself
        is never shuffled.
        """
        base = f"{self.root}/{table}"
        rows = self.spark.read.option("basePath", base).parquet(f"{base}/{BATCH_COLUMN}=*")
        committed = self.spark.read.parquet(self._ledger).select(BATCH_COLUMN).distinct()
        return (
            rows.join(committed, BATCH_COLUMN, "left_semi")
            .join(self.superseded(file_column), [BATCH_COLUMN, file_column], "left_anti")
            .drop(BATCH_COLUMN)
        )


def job_store(spark: SparkSession, job: str) -> TableStore:
    """A fresh table store for one run of ``job``.

    It lives under the session's ``spark.starloom.store`` folder when that is
    set, else under the shared folder of ``starloom.session.shared_dir``.
    """
    from starloom.session import shared_dir

    base = spark.conf.get("spark.starloom.store", None) or shared_dir(spark)
    return TableStore(spark, f"{base.rstrip('/')}/starloom/{job}-{uuid.uuid4().hex[:12]}")
