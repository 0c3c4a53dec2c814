"""Values at the edges: large ids, constant ratings, empty facts, hot sort keys, late files.

All rows and files are invented for the tests.
"""

from __future__ import annotations

import os
import time
from glob import glob

from pyspark.sql import functions as F

from starloom.operators.audit import revenue_reconciliation, tables_match
from starloom.operators.checks import duplicate_records, star_key_violations, star_reference_violations, supplier_variants
from starloom.operators.marts import report_time
from starloom.operators.questions import rating_sales_correlation
from starloom.operators.staging import EXPORT_COLUMNS
from starloom.operators.star import staging_record_key
from starloom.sources.landing import read_landing, stream_landing
from starloom.sources.store import TableStore
from tests.builders import FACT_SCHEMA, staging_rows


def test_ids_above_the_int_range_keep_their_key(spark):
    rows = staging_rows(spark, [{"file_id": 7, "id": "3000000000"}])
    assert rows.select(staging_record_key().alias("k")).first()["k"] == 3000007000


def test_a_constant_rating_has_no_correlation(spark):
    quality = spark.range(0, 1000, 1, 5).select(F.lit(3.7).alias("rating"), F.col("id").alias("total_sold"))
    assert rating_sales_correlation(quality).first()["correlation"] is None


def test_an_empty_fact_has_zero_sales(spark):
    fact = spark.createDataFrame([], FACT_SCHEMA)
    empty = spark.createDataFrame(
        [], "revenue double, total_sold bigint, total_spent double, order_count bigint, total_revenue double")
    names = ["products", "quality", "customers", "time", "stores", "suppliers"]
    totals = revenue_reconciliation(fact, {f"report_{n}": empty for n in names})
    assert totals.where("source = 'star_sale'").first()["sales"] == 0
    assert report_time(fact).count() == 0


def test_one_sort_key_on_a_third_of_the_rows_is_written_in_several_files(spark, scratch):
    rows = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("name"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        location = TableStore(spark, scratch).write("report", rows, sort_by=["name"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = [spark.read.parquet(f) for f in sorted(glob(location + "/part-*"))]
    names = [[r["name"] for r in f.collect()] for f in files]
    assert sum("hot" in n for n in names) > 1
    flat = [n for part in names for n in part]
    assert flat == sorted(flat)


def test_a_late_file_with_an_old_time_stamp_is_streamed(spark, scratch):
    landing, out = scratch + "/landing", scratch + "/out"
    os.mkdir(landing)
    for number, age_days in ((1, 0), (2, 10), (3, 0)):
        path = f"{landing}/shop ({number}).csv"
        with open(path, "w", encoding="utf-8") as f:
            f.write(",".join(EXPORT_COLUMNS) + "\n" + "1" + "," * (len(EXPORT_COLUMNS) - 1) + "\n")
        stamp = time.time() - age_days * 86_400
        os.utime(path, (stamp, stamp))
        query = stream_landing(spark, landing).writeStream.option("checkpointLocation", scratch + "/log").trigger(availableNow=True).start(out)
        query.awaitTermination()
    assert sorted(r["file_id"] for r in spark.read.parquet(out).collect()) == [1, 2, 3]
    assert read_landing(spark, landing).count() == 3


def test_a_sale_with_an_unknown_reference_is_reported(spark):
    fact = spark.createDataFrame([(1, 10, 20, 30, 40, 50, None, 1, None), (2, 99, None, 30, 40, 50, None, 1, None)], FACT_SCHEMA)
    keys = {"star_customer": ("customer_id", 10), "star_seller": ("seller_id", 20), "star_product": ("product_id", 30),
            "star_store": ("store_id", 40), "star_supplier": ("supplier_id", 50)}
    star = {"star_sale": fact} | {t: spark.createDataFrame([(k,)], f"{c} bigint") for t, (c, k) in keys.items()}
    found = [tuple(r.asDict().values()) for r in star_reference_violations(star).collect()]
    assert len(found) == 1 and 99 in found[0]


def test_repeated_and_missing_star_keys_are_listed(spark):
    stores = spark.createDataFrame([(1,), (1,), (2,), (None,)], "store_id bigint")
    sales = spark.createDataFrame([(5,), (6,)], "sale_id bigint")
    found = star_key_violations({"dim_store": stores, "fact_sales": sales}).collect()
    assert {tuple(r) for r in found} == {("dim_store", 1, 2), ("dim_store", None, 1)}


def test_suppliers_that_differ_in_case_or_spacing_are_variants(spark):
    names = ["Acme Pets", "ACME  pets", "Acme Pets", "Other"]
    rows = staging_rows(spark, [{"id": str(i), "supplier_name": n, "supplier_city": "Oslo"} for i, n in enumerate(names)])
    found = supplier_variants(rows).collect()
    assert [(r["supplier_name"], r["variant_count"], len(set(r["supplier_ids"])), r["sale_count"]) for r in found] == [
        ("acme pets", 2, 2, 3)]


def test_a_doubled_or_changed_table_does_not_match(spark):
    table = spark.createDataFrame([(1, None), (2, "b")], "id int, name string")
    changed = spark.createDataFrame([(1, None), (2, "c")], "id int, name string")
    none = table.limit(0)
    found = tables_match(
        {"same": table, "doubled": table.union(table), "changed": changed, "none": none, "lost": none},
        {"same": table, "doubled": table, "changed": table, "none": none, "lost": table})
    assert {tuple(r) for r in found.collect()} == {
        ("same", 2, True), ("doubled", 4, False), ("changed", 2, False), ("none", 0, True), ("lost", 0, False)}


def test_rows_stay_in_place_when_few_records_repeat(spark):
    rows = staging_rows(spark, [{"id": str(i % 99)} for i in range(100)]).withColumn("source_file", F.lit("a.csv"))
    found = duplicate_records(rows)
    assert [tuple(r) for r in found.collect()] == [("a.csv", "0", 2)]
    assert "BroadcastHashJoin" in found._jdf.queryExecution().sparkPlan().toString()
