"""Pipelines: star build with checks and resume, reports, declarations, merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.operators.staging import staging_from_records
from starloom.operators.star import STAR_WRITE_ORDER
from starloom.plans import declare, incremental, marts_load, star_load
from starloom.reference_sql import reference_sql
from starloom.sources.catalog import Catalog
from starloom.sources.store import TableStore
from tests.builders import staging_rows
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def small(spark, sf0001):
    records = spark.read.parquet(f"{sf0001}/sale_records.parquet")
    return {
        "staging": staging_from_records(records),
        "table_columns": spark.read.parquet(f"{sf0001}/table_columns.parquet"),
    }


@pytest.mark.parametrize(
    "name", ["build_star", "build_marts", "declare_tables", "staging_cast_failures"]
)
def test_writing_jobs_match_reference_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001), reference_sql(name))


def test_build_star_twice_replaces_instead_of_appending(spark, scratch, small):
    store = TableStore(spark, scratch)
    first = star_load.build_star(small["staging"], store, small["table_columns"])
    counts = {n: df.count() for n, df in first.items()}
    second = star_load.build_star(small["staging"], store, small["table_columns"])
    assert {n: df.count() for n, df in second.items()} == counts
    assert set(store.tables()) >= set(STAR_WRITE_ORDER)


def test_build_star_writes_dimensions_before_the_fact(spark, scratch, small):
    written = []
    star_load.build_star(small["staging"], TableStore(spark, scratch), on_written=written.append)
    assert written == STAR_WRITE_ORDER


def test_failing_on_violations_stops_before_any_star_table(spark, scratch):
    rows = [{"id": "1"}, {"id": "1"}]
    store = TableStore(spark, scratch)
    with pytest.raises(star_load.StarViolations):
        star_load.build_star(staging_rows(spark, rows), store, on_violation="fail")
    assert not store.exists("fact_sales")


def test_resume_skips_tables_of_the_stopped_run(spark, scratch, small):
    class Stop(Exception):
        pass

    def stop_after_product(name):
        if name == "dim_product":
            raise Stop

    store = TableStore(spark, scratch)
    with pytest.raises(Stop):
        star_load.build_star(small["staging"], store, on_written=stop_after_product)
    written = []
    resumed = TableStore(spark, scratch)
    star = star_load.build_star(small["staging"], resumed, resume=True, on_written=written.append)
    assert written == ["dim_store", "dim_supplier", "fact_sales"]
    assert star["fact_sales"].count() == small["staging"].count()
    assert star["dim_customer"].count() == star["dim_customer"].select("customer_id").distinct().count()


def test_a_resumed_build_does_not_read_the_staging_rows_again(spark, scratch, small):
    class Stop(Exception):
        pass

    def stop(_name):
        raise Stop

    with pytest.raises(Stop):
        star_load.build_star(small["staging"], TableStore(spark, scratch), small["table_columns"], on_written=stop)
    unreadable = small["staging"].withColumn("id", F.raise_error(F.lit("made-up failure for the test")).cast("string"))
    star = star_load.build_star(unreadable, TableStore(spark, scratch), small["table_columns"], resume=True)
    assert star["fact_sales"].count() == small["staging"].count()


def test_declare_tables_leaves_existing_rows(spark, scratch, small):
    store = TableStore(spark, scratch)
    store.write("report_time", spark.createDataFrame([(2021, 1, 1.0, 1.0, 1)], 
                "year int, month int, total_revenue double, avg_order double, order_count bigint"))
    catalog = Catalog.from_frame(small["table_columns"])
    first = declare.declare_tables(catalog, store).collect()
    second = declare.declare_tables(catalog, store).collect()
    assert first == second
    assert store.read("report_time").count() == 1
    assert store.read("dim_store").count() == 0
    assert {r["table_name"] for r in first} == set(catalog.tables)


def test_reports_are_written_in_sort_key_order(spark, scratch, sf0001):
    store = TableStore(spark, scratch)
    star = {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in
            ["star_sale", "star_customer", "star_product", "star_store", "star_supplier"]}
    catalog = Catalog.from_frame(spark.read.parquet(f"{sf0001}/table_columns.parquet"))
    marts_load.build_marts(star, store, catalog)
    rows = marts_load.read_in_written_order(store, "report_stores").orderBy("row_position").collect()
    keys = [(r["country"] or "", r["store_name"] or "") for r in rows]
    assert keys == sorted(keys)


def test_merging_a_delivery_twice_changes_nothing(spark, scratch, small):
    staging = small["staging"]
    store = TableStore(spark, scratch)
    incremental.merge_star(staging, store)
    once = {n: sorted(map(tuple, df.collect())) for n, df in incremental.current_star(store).items()}
    incremental.merge_star(staging, store)
    twice = {n: sorted(map(tuple, df.collect())) for n, df in incremental.current_star(store).items()}
    assert once == twice
    full = star_load.build_star(staging, TableStore(spark, scratch + "/full"))
    assert once["fact_sales"] == sorted(map(tuple, full["fact_sales"].collect()))
    assert once["dim_product"] == sorted(map(tuple, full["dim_product"].collect()))


def test_merged_dimensions_keep_one_row_for_keys_shared_across_files(spark, scratch):
    # File 0 runs past 1,000 records: its record 1001 has the key of file 1's record 1.
    rows = [
        {"file_id": 0, "id": "1001", "customer_first_name": "Zoe"},
        {"file_id": 0, "id": "2", "customer_first_name": "Ann"},
        {"file_id": 1, "id": "1", "customer_first_name": "Bob"},
        {"file_id": 1, "id": "2", "customer_first_name": "Cy"},
    ]
    staging = staging_rows(spark, rows)
    store = TableStore(spark, scratch)
    incremental.merge_star(staging.where("file_id = 0"), store)
    incremental.merge_star(staging.where("file_id = 1"), store)
    merged = sorted(map(tuple, incremental.current_star(store)["dim_customer"].collect()), key=str)
    full = star_load.build_star(staging, TableStore(spark, scratch + "/full"))["dim_customer"]
    assert merged == sorted(map(tuple, full.collect()), key=str)
    assert [r[0] for r in sorted(merged)] == [2, 1001, 1002]
