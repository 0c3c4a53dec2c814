"""The Parquet table store: snapshots, runs, delivery batches."""

from __future__ import annotations

import os

from starloom.sources.store import TableStore


def test_replacing_a_table_keeps_the_old_snapshot(spark, scratch):
    store = TableStore(spark, scratch)
    first = store.write("t", spark.range(3))
    second = store.write("t", spark.range(5))
    assert store.read("t").count() == 5
    assert os.path.isdir(first) and os.path.isdir(second)
    # A new store object sees the same current snapshot.
    assert TableStore(spark, scratch).read("t").count() == 5
    assert store.tables() == ["t"]


def test_sorted_write_orders_files(spark, scratch):
    store = TableStore(spark, scratch)
    df = spark.createDataFrame([(i % 7, i) for i in range(200)], "k int, v int").repartition(5)
    store.write("s", df, sort_by=["k", "v"])
    from starloom.plans.marts_load import read_in_written_order

    rows = read_in_written_order(store, "s").orderBy("row_position").collect()
    assert [r["row_position"] for r in rows] == list(range(1, 201))
    keys = [(r["k"], r["v"]) for r in rows]
    assert keys == sorted(keys)


def test_open_run_is_found_until_completed(spark, scratch):
    store = TableStore(spark, scratch)
    run = store.begin_run("job")
    store.write("a", spark.range(1), run_id=run, job="job")
    again = TableStore(spark, scratch)
    assert again.open_run("job") == run
    assert again.written_in_run(run) == {"a"}
    again.complete_run(run, "job")
    assert TableStore(spark, scratch).open_run("job") is None


def test_batches_replace_redelivered_files_only(spark, scratch):
    store = TableStore(spark, scratch)
    first = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "file_id int, v string")
    store.write_batch("t", first, 1)
    store.commit_batch(1, first.select("file_id"))
    second = spark.createDataFrame([(2, "d")], "file_id int, v string")
    store.write_batch("t", second, 2)
    # Not yet committed: readers still see the first delivery.
    assert sorted(r["v"] for r in store.read_current("t").collect()) == ["a", "b", "c"]
    store.commit_batch(2, second.select("file_id"))
    assert sorted(r["v"] for r in store.read_current("t").collect()) == ["a", "d"]


def test_a_failed_table_leaves_its_whole_group_uncommitted(spark, scratch):
    import pytest
    from pyspark.sql import functions as F

    store = TableStore(spark, scratch)
    store.write("a", spark.range(2))
    broken = spark.range(3).select(F.raise_error(F.lit("made-up failure for the test")).alias("x"))
    with pytest.raises(Exception):
        store.write_all({"a": spark.range(9), "b": broken})
    again = TableStore(spark, scratch)
    assert again.read("a").count() == 2
    assert not again.exists("b")


def test_appending_keeps_earlier_files(spark, scratch):
    store = TableStore(spark, scratch)
    first = store.append("t", spark.range(3))
    before = sorted(os.listdir(first))
    store.append("t", spark.range(2))
    assert sorted(os.listdir(first)) == before
    assert sorted(r["id"] for r in TableStore(spark, scratch).read("t").collect()) == [0, 0, 1, 1, 2]
    store.write("t", spark.range(1))
    assert store.read("t").count() == 1


def test_changes_merge_by_key_with_null_keys(spark, scratch, monkeypatch):
    schema = "k string, n int, v string"
    store = TableStore(spark, scratch)
    store.write("t", spark.createDataFrame([("a", 1, "x"), ("a", None, "x"), (None, None, "x"), ("b", 2, "x")], schema))
    changed = schema + ", _removed boolean"
    store.write_changes({"t": spark.createDataFrame([("a", None, "y", False), ("c", 3, "y", False)], changed)})
    store.write_changes({"t": spark.createDataFrame([(None, None, None, True), ("c", 3, "z", False)], changed)})
    expected = [("a", None, "y"), ("a", 1, "x"), ("b", 2, "x"), ("c", 3, "z")]
    again = TableStore(spark, scratch)
    assert sorted(map(tuple, again.read_keyed("t", ["k", "n"]).collect()), key=str) == sorted(expected, key=str)
    monkeypatch.setattr("starloom.sources.store.CHANGES_KEPT", 2)
    again.merge_changes({"t": ["k", "n"]})
    assert sorted(map(tuple, again.read("t").collect()), key=str) == sorted(expected, key=str)


def test_a_reader_opens_few_log_files_after_many_commits(spark, scratch, monkeypatch):
    monkeypatch.setattr("starloom.sources.store.LOG_CHECKPOINT", 4)
    early = TableStore(spark, scratch)
    store = TableStore(spark, scratch)
    early.begin_run("early")
    for i in range(9):
        store.write("t", spark.range(i))
    # A writer that opened the store before the checkpoints must not be lost.
    early.write("other", spark.range(2))
    again = TableStore(spark, scratch)
    assert again.read("t").count() == 8 and again.read("other").count() == 2 and again.open_run("early")
    assert len(again.files_to_open()) <= 4


def _files(store, table):
    return store.read(table).inputFiles()


def test_compaction_merges_small_files_and_keeps_every_row(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.createDataFrame([(1, " a "), (1, " a "), (2, None)], "n int, v string")
    for _ in range(12):
        store.append("t", rows.repartition(2))
    before = store.read("t")
    assert store.compact("t") and len(_files(store, "t")) == 1
    assert sorted(map(str, store.read("t").collect())) == sorted(map(str, before.collect()))
    # The reader from before still has all rows; a new one opens one data file and one log file.
    assert before.count() == 36 and len(TableStore(spark, scratch).files_to_open()) == 1
    assert not store.compact("t")
    store.append("t", rows)
    assert TableStore(spark, scratch).read("t").count() == 39
    assert store.compact("t") and store.read("t").count() == 39


def test_much_data_is_merged_by_several_tasks(spark, scratch):
    from pyspark.sql import functions as F

    store = TableStore(spark, scratch)
    for part in range(4):
        store.append("t", spark.range(300_000).select(*(F.rand(10 * part + i).alias(f"c{i}") for i in range(10))))
    assert store.compact("t")
    sizes = [os.path.getsize(f.removeprefix("file://")) for f in _files(store, "t")]
    assert 3 <= len(sizes) <= 5 and max(sizes) < 40_000_000 and store.read("t").count() == 1_200_000


def test_large_files_are_left_alone(spark, scratch):
    store = TableStore(spark, scratch)
    large = store.write("t", spark.range(20_000).coalesce(1))
    for _ in range(3):
        store.append("t", spark.range(10).coalesce(1))
    assert store.compact("t", file_bytes=50_000)
    assert large in store.locations("t") and len(store.locations("t")) == 2 and store.read("t").count() == 20_030


def test_rows_written_during_a_compaction_are_kept(spark, scratch):
    store, other = TableStore(spark, scratch), TableStore(spark, scratch)
    for _ in range(3):
        store.append("t", spark.range(2))
    # ``store`` knows nothing of what ``other`` commits from here on.
    other.append("t", spark.range(5))
    store.compact("t")
    assert TableStore(spark, scratch).read("t").count() == 11
    store.append("t", spark.range(1))
    TableStore(spark, scratch).write("t", spark.range(7))
    store.compact("t")
    assert TableStore(spark, scratch).read("t").count() == 7


def test_a_stopped_compaction_changes_nothing(spark, scratch, monkeypatch):
    import pytest

    store = TableStore(spark, scratch)
    for _ in range(3):
        store.append("t", spark.range(2))

    def stop(rows):
        raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(store, "_append_log_rows", stop)
    with pytest.raises(RuntimeError):
        store.compact("t")
    again = TableStore(spark, scratch)
    assert again.read("t").count() == 6 and again.compact("t") and again.read("t").count() == 6
