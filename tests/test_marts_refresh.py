"""Stored reports after deliveries equal reports computed anew (all values invented)."""

from __future__ import annotations

import os
import random

from starloom.operators.marts import all_reports
from starloom.plans import marts_refresh
from starloom.sources.store import TableStore
from tests.builders import CUSTOMER_SCHEMA, FACT_SCHEMA, PRODUCT_SCHEMA, STORE_SCHEMA, SUPPLIER_SCHEMA, product, sale


def star_of(spark):
    return {
        "star_customer": spark.createDataFrame([(i, f"N{i}", None, *[None] * 7) for i in range(1, 9)], CUSTOMER_SCHEMA),
        "star_product": spark.createDataFrame(
            [product(i, name=f"P{i % 3}", price=None if i == 2 else "3.35", rating=None if i % 2 else "4.5") for i in range(1, 8)], PRODUCT_SCHEMA),
        "star_store": spark.createDataFrame([(i, f"S{i}", *[None] * 6) for i in range(1, 4)], STORE_SCHEMA),
        "star_supplier": spark.createDataFrame([(i, f"U{i}", *[None] * 6) for i in range(1, 4)], SUPPLIER_SCHEMA),
    }


def some_sale(rng, sale_id):
    return sale(
        sale_id, customer=rng.choice([None, *range(1, 12)]), product=rng.choice([None, *range(1, 10)]), store=rng.choice([None, 1, 2, 3, 9]),
        supplier=rng.choice([None, 1, 2, 3]), date=rng.choice([None, "2021-01-05", "2021-02-07", "2022-01-01"]),
        qty=rng.choice([None, 1, 2]), total=rng.choice([None, "0.00", "10.05", "7.33"]))


def rows(df):
    return sorted(map(str, map(tuple, df.select(*sorted(df.columns)).collect())))


def test_refreshed_reports_equal_a_full_build(spark, scratch, monkeypatch):
    monkeypatch.setattr("starloom.sources.store.CHANGES_KEPT", 2)
    rng = random.Random(5)
    star = star_of(spark)
    sales = {i: some_sale(rng, i) for i in range(60)}
    # The only sale of its month, customer and store: correcting it leaves groups without sales.
    sales[99] = sale(99, customer=8, product=7, store=3, supplier=3, date="2030-01-01")
    store = TableStore(spark, scratch)
    marts_refresh.write_reports({**star, "star_sale": spark.createDataFrame(list(sales.values()), FACT_SCHEMA)}, store)
    for delivered in ([99, *range(0, 60, 7)], range(50, 70)):
        delivery = {i: some_sale(rng, i) for i in delivered}
        if 99 in delivery:
            delivery[99] = sale(99)
        sales |= delivery
        arrived = spark.createDataFrame(list(delivery.values()), FACT_SCHEMA)
        assert marts_refresh.refresh_reports(arrived, star, store)
        assert not marts_refresh.refresh_reports(arrived, star, TableStore(spark, scratch))
        expected = all_reports({**star, "star_sale": spark.createDataFrame(list(sales.values()), FACT_SCHEMA)})
        for name, report in expected.items():
            assert rows(marts_refresh.read_report(store, name)) == rows(report), name


def test_a_small_delivery_writes_only_the_groups_it_touches(spark, scratch):
    star = star_of(spark)
    sales = [sale(i, customer=1 + i % 8, product=1, store=1, supplier=1, date="2021-01-05") for i in range(40)]
    store = TableStore(spark, scratch)
    marts_refresh.write_reports({**star, "star_sale": spark.createDataFrame(sales, FACT_SCHEMA)}, store)
    before = {f: os.path.getmtime(f) for f in _files(scratch, "report_customers")}
    marts_refresh.refresh_reports(spark.createDataFrame([sale(100, customer=2, date="2021-01-05")], FACT_SCHEMA), star, store)
    after = _files(scratch, "report_customers")
    assert all(os.path.getmtime(f) == time for f, time in before.items())
    assert [r["customer_id"] for r in spark.read.parquet(*(f for f in after if f not in before)).collect()] == [2]


def _files(root, table):
    return [os.path.join(d, f) for d, _, names in os.walk(os.path.join(root, table)) for f in names if f.endswith(".parquet")]
