"""Column profiles, keyed records, seasons and appended loads on small invented tables."""

from __future__ import annotations

import os

import pytest

from starloom.operators.marts import all_reports
from starloom.operators.profile import profile
from starloom.operators.questions import seasonality_index
from starloom.operators.staging import EXPORT_COLUMNS
from starloom.plans.loading import append_staging
from starloom.plans.record_export import export_records
from starloom.sources.store import TableStore
from tests.builders import CUSTOMER_SCHEMA, FACT_SCHEMA, PRODUCT_SCHEMA, STORE_SCHEMA, SUPPLIER_SCHEMA, product, sale


def test_profile_counts_exact_values_and_breaks_ties_by_code_point(spark):
    rows = spark.createDataFrame([("b", None, ""), ("a", None, "😀é"), ("b", None, None), ("a", None, "\uffff"), ("B ", None, None)], "x string, y string, z string")
    found = {r[0]: tuple(r)[1:] for r in profile(rows, ["x", "y", "z"]).collect()}
    assert found == {"x": (0, 3, 1, 2, "a", 2), "y": (5, 0, None, None, None, None), "z": (2, 3, 0, 2, "", 1)}
    assert [tuple(r) for r in profile(rows.limit(0), ["x"]).collect()] == [("x", 0, 0, None, None, None, None)]


def test_records_have_unique_escaped_keys(spark, scratch):
    names = ["a:b", "a\\", "a\\:b", None, "a"]
    star = {
        "star_sale": spark.createDataFrame([sale(i, product=i, date="2021-03-05", total="4567890.10") for i in range(5)] + [sale(9)], FACT_SCHEMA),
        "star_product": spark.createDataFrame([product(i, name=n, category=":" if i else None) for i, n in enumerate(names)], PRODUCT_SCHEMA),
        **{f"star_{n}": spark.createDataFrame([], s) for n, s in [("customer", CUSTOMER_SCHEMA), ("store", STORE_SCHEMA), ("supplier", SUPPLIER_SCHEMA)]},
    }
    reports = all_reports(star)
    store = TableStore(spark, scratch)
    export_records(reports, store)
    found = export_records(reports, store).collect()
    records = {(r["record_key"], r["field"]): r["value"] for r in found}
    assert len(records) == len(found)
    assert len({key for key, _ in records}) == sum(report.count() for report in reports.values())
    assert records["report_products:a\\:b:\\N:4.0:5", "product_name"] == "a:b"
    assert records["report_products:\\N:\\::4.0:5", "avg_rating"] == "4.0"
    assert records["report_time:2021:3", "total_revenue"] == "22839450.50"
    assert ("report_time:\\N:\\N", "year") not in records and records["report_time:\\N:\\N", "order_count"] == "1"


def test_seasons_need_full_years(spark):
    schema = "year int, month int, total_revenue double, avg_order double, order_count bigint"
    full = [(2021, m, 10.0 * m, 1.0, 1) for m in range(1, 13)] + [(2022, m, 5.0, 1.0, 1) for m in range(1, 13)]
    partial = [(2023, m, 9.0 if m > 1 else None, 1.0, 1) for m in range(1, 13)] + [(2024, m, 0.0, 0.0, 1) for m in range(1, 13)] + [(None, None, 7.0, 1.0, 1)]
    found = {r["month"]: r for r in seasonality_index(spark.createDataFrame(full + partial, schema)).collect()}
    assert len(found) == 12 and {r["year_count"] for r in found.values()} == {2}
    assert sum(r["seasonal_index"] for r in found.values()) == pytest.approx(12)
    assert (found[12]["lowest_ratio"], found[12]["highest_ratio"]) == pytest.approx((1.0, 120 / 65))
    assert seasonality_index(spark.createDataFrame(partial, schema)).collect() == []


def test_appended_deliveries_add_rows_and_keep_files(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "shop (4).csv"), "w", encoding="utf-8") as f:
        f.write(",".join(EXPORT_COLUMNS) + "\n" + "7" + "," * 49 + "\n")
    append_staging(spark, landing, store)
    files = {f: os.path.getmtime(f.removeprefix("file://")) for f in store.read("mock_data").inputFiles()}
    rows = append_staging(spark, landing, store)
    assert [(r["file_id"], r["id"]) for r in rows.collect()] == [(4, "7")] * 2
    assert files.items() <= {f: os.path.getmtime(f.removeprefix("file://")) for f in rows.inputFiles()}.items()
