"""Streams over a landing folder that is filled while they run (files invented here)."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from starloom.operators.marts import report_time
from starloom.operators.star import fact_sales
from starloom.operators.staging import EXPORT_COLUMNS
from starloom.sources.landing import read_landing
from starloom.sources.store import TableStore
from starloom.streaming import landing_stream
from tests.plans import plan_text

HEADER = ",".join(EXPORT_COLUMNS)


def _export(folder, name, rows):
    lines = [HEADER]
    for rid, date, total in rows:
        values = {"id": rid, "sale_date": date, "sale_total_price": total}
        lines.append(",".join(values.get(c, "") for c in EXPORT_COLUMNS))
    tmp = os.path.join(folder, "." + name + ".tmp")
    with open(tmp, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    os.replace(tmp, os.path.join(folder, name))


FILES = [
    ("shop (1).csv", [("1", "1/5/2021", "10.00"), ("2", "2/5/2021", "5.005")]),
    ("shop (2).csv", [("1", "1/9/2021", "2.50"), ("1", "1/9/2021", "2.50")]),
    ("shop (3).csv", [("1", "2021-03-01", "1.00"), ("2", "3/1/2021", "n/a")]),
]


def test_staging_stream_loads_each_file_once_across_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "staging"), os.path.join(scratch, "ckpt")
    for name, rows in FILES:
        _export(landing, name, rows)
        landing_stream.start_staging_stream(spark, landing, out, ckpt).awaitTermination()
    _export(landing, "ignored.txt", [("9", "1/1/2021", "1.00")])
    landing_stream.start_staging_stream(spark, landing, out, ckpt).awaitTermination()
    streamed = sorted(map(tuple, spark.read.parquet(out).collect()), key=str)
    batch = sorted(map(tuple, read_landing(spark, landing).collect()), key=str)
    assert streamed == batch and len(streamed) == 6


def test_monthly_stream_equals_the_batch_report(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    store = TableStore(spark, os.path.join(scratch, "store"))
    ckpt = os.path.join(scratch, "ckpt")
    for name, rows in FILES:
        _export(landing, name, rows)
        landing_stream.start_monthly_stream(spark, landing, store, ckpt).awaitTermination()
    streamed = sorted(map(tuple, store.read("report_time").collect()), key=str)
    batch = sorted(map(tuple, report_time(fact_sales(read_landing(spark, landing))).collect()), key=str)
    assert streamed == batch
    assert (2021, 1, 15.0, 5.0, 3) in streamed


def test_the_state_of_the_monthly_stream_is_not_held_by_one_task(spark, scratch):
    plans = []

    class Store(TableStore):
        def write(self, table, df, *args, **kwargs):
            plans.append(plan_text(df))
            return super().write(table, df, *args, **kwargs)

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _export(landing, *FILES[0])
    store = Store(spark, os.path.join(scratch, "store"))
    landing_stream.start_monthly_stream(spark, landing, store, os.path.join(scratch, "ckpt")).awaitTermination()
    assert plans and all("SinglePartition" in plan and "Coalesce" not in plan for plan in plans)
    assert len(store.read("report_time").inputFiles()) == 1


def test_a_backlog_is_read_in_bounded_batches(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for name, rows in FILES:
        _export(landing, name, rows)
    out, ckpt = os.path.join(scratch, "staging"), os.path.join(scratch, "ckpt")
    query = landing_stream.start_staging_stream(spark, landing, out, ckpt, files_per_trigger=1)
    query.awaitTermination()
    assert len(query.recentProgress) >= len(FILES)
    assert spark.read.parquet(out).count() == 6


def test_streams_reject_a_header_in_another_letter_case(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "shop (1).csv"), "w", encoding="utf-8") as f:
        f.write(HEADER.upper() + "\n" + "," * (len(EXPORT_COLUMNS) - 1) + "\n")
    with pytest.raises(StreamingQueryException):
        landing_stream.start_staging_stream(spark, landing, os.path.join(scratch, "out"), os.path.join(scratch, "a")).awaitTermination()
    store = TableStore(spark, os.path.join(scratch, "store"))
    with pytest.raises(StreamingQueryException):
        landing_stream.start_monthly_stream(spark, landing, store, os.path.join(scratch, "b")).awaitTermination()
