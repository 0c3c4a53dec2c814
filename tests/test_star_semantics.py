"""Star builders and reports on small invented tables with awkward rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from starloom.operators import checks, marts, questions
from starloom.operators import star as star_ops
from tests.plans import plan_text
from tests.builders import (
    CUSTOMER_SCHEMA,
    FACT_SCHEMA,
    PRODUCT_SCHEMA,
    STORE_SCHEMA,
    SUPPLIER_SCHEMA,
    product,
    sale,
    staging_rows,
)


def test_dedup_picks_the_same_row_under_any_partitioning(spark):
    rows = [
        {"id": "5", "customer_first_name": "Zed", "customer_age": "40"},
        {"id": "5", "customer_first_name": "Amy", "customer_age": "31"},
        {"id": "5", "customer_first_name": None, "customer_age": "77"},
    ]
    staging = staging_rows(spark, rows)
    picks = set()
    for n in (1, 2, 3, 7):
        dim = star_ops.dim_customer(staging.repartition(n))
        picks.add(tuple(dim.first()))
    assert len(picks) == 1
    assert dim.count() == 1


def test_fact_points_at_the_record_named_by_its_pointer(spark):
    rows = [
        {"id": "1", "sale_customer_id": "2", "customer_first_name": "Own", "sale_total_price": "5.00"},
        {"id": "2", "sale_customer_id": "2", "customer_first_name": "Other", "sale_total_price": "7.00"},
    ]
    staging = staging_rows(spark, rows)
    fact = star_ops.fact_sales(staging)
    customers = star_ops.dim_customer(staging)
    report = marts.report_customers(fact, customers).collect()
    assert len(report) == 1
    assert report[0]["customer_id"] == 1002 and report[0]["full_name"] == "Other"
    assert report[0]["order_count"] == 2 and report[0]["total_spent"] == 12.0


def test_fact_keeps_repeats_and_copies_the_total(spark):
    row = {"id": "3", "product_price": "2.00", "sale_quantity": "4", "sale_total_price": "9.99",
           "sale_date": "02/03/2021"}
    fact = star_ops.fact_sales(staging_rows(spark, [row, row]))
    got = fact.collect()
    assert len(got) == 2
    assert got[0]["total_price"] == Decimal("9.99") and got[0]["quantity"] == 4
    assert str(got[0]["sale_date"]) == "2021-02-03"


def test_null_and_unmatched_references(spark):
    rows = [
        {"id": "1", "sale_customer_id": None, "sale_seller_id": "1", "sale_product_id": "1"},
        {"id": "2", "sale_customer_id": "9", "sale_seller_id": "1", "sale_product_id": "1"},
    ]
    staging = staging_rows(spark, rows)
    found = checks.foreign_key_violations(staging).collect()
    assert [(r["sale_id"], r["column_name"], r["key_value"]) for r in found] == [
        (1002, "customer_id", 1009)
    ]
    fact = star_ops.fact_sales(staging)
    assert marts.report_customers(fact, star_ops.dim_customer(staging)).count() == 0


def test_primary_key_check_reports_repeats_nulls_and_collisions(spark):
    rows = [
        {"file_id": 0, "id": "1001"},
        {"file_id": 1, "id": "1"},
        {"id": "x"},
        {"id": "7", "store_name": None},
        {"id": "8", "store_name": ""},
    ]
    found = {(r["table_name"], r["key_value"]): r["row_count"]
             for r in checks.primary_key_violations(staging_rows(spark, rows)).collect()}
    assert found[("fact_sales", 1001)] == 2
    assert found[("fact_sales", None)] == 1
    # NULL and '' give the same checksum but are two tuples.
    assert found[("dim_store", 1463542826)] == 2


def test_length_check_counts_characters(spark, sf0001):
    table_columns = spark.read.parquet(f"{sf0001}/table_columns.parquet")
    rows = [{"id": "1", "customer_postal_code": "1" * 21}, {"id": "2", "customer_postal_code": "1" * 20},
            {"id": "3", "customer_first_name": "é" * 100}]
    staging = staging_rows(spark, rows).withColumn("source_file", F.lit("f (1).csv"))
    found = checks.column_length_violations(staging, table_columns).collect()
    assert [(r["id"], r["table_name"], r["column_name"], r["length"], r["max_length"]) for r in found] == [
        ("1", "dim_customer", "postal_code", 21, 20)
    ]


def _star(spark, sales, products=(), customers=(), stores=(), suppliers=()):
    return {
        "star_sale": spark.createDataFrame(list(sales), FACT_SCHEMA),
        "star_product": spark.createDataFrame(list(products), PRODUCT_SCHEMA),
        "star_customer": spark.createDataFrame(list(customers), CUSTOMER_SCHEMA),
        "star_store": spark.createDataFrame(list(stores), STORE_SCHEMA),
        "star_supplier": spark.createDataFrame(list(suppliers), SUPPLIER_SCHEMA),
    }


def test_products_with_two_ratings_are_two_rows(spark):
    t = _star(
        spark,
        [sale(1, product=1, qty=2), sale(2, product=2, qty=3), sale(3, product=3, qty=None)],
        [product(1, rating="4.0"), product(2, rating="3.0"), product(3, rating="4.0")],
    )
    rows = marts.report_products(t["star_sale"], t["star_product"]).orderBy("avg_rating").collect()
    assert [(r["avg_rating"], r["total_sold"], r["revenue"]) for r in rows] == [
        (3.0, 3, 10.0), (4.0, 2, 20.0)
    ]


def test_unparseable_dates_form_one_null_month(spark):
    t = _star(spark, [sale(1, date=None), sale(2, date=None), sale(3, date="2021-02-01")])
    rows = {(r["year"], r["month"]): r["order_count"] for r in marts.report_time(t["star_sale"]).collect()}
    assert rows == {(None, None): 2, (2021, 2): 1}


def test_supplier_price_is_averaged_over_sales(spark):
    suppliers = [(7, "Acme", None, None, None, None, None, "Chile")]
    t = _star(
        spark,
        [sale(1, product=1, supplier=7), sale(2, product=1, supplier=7), sale(3, product=2, supplier=7),
         sale(4, product=None, supplier=7)],
        [product(1, price="10.00"), product(2, price="40.00")],
        suppliers=suppliers,
    )
    r = marts.report_suppliers(t["star_sale"], t["star_supplier"], t["star_product"]).first()
    assert r["avg_product_price"] == 20.0 and r["order_count"] == 3 and r["revenue"] == 30.0


def test_flagship_store_skew_is_aggregated_before_the_join(spark):
    stores = [(1, "Big", None, "Port", None, "US", None, None), (2, "Small", None, "Town", None, "US", None, None)]
    sales = [sale(i, store=1, total="1.00") for i in range(300)] + [sale(1000, store=2, total="2.50")]
    t = _star(spark, sales, stores=stores)
    report = marts.report_stores(t["star_sale"], t["star_store"])
    got = {r["store_id"]: (r["order_count"], r["revenue"], r["avg_check"]) for r in report.collect()}
    assert got == {1: (300, 300.0, 1.0), 2: (1, 2.5, 2.5)}
    plan = plan_text(report)
    # The fact is aggregated per store (partial, then final) before it meets the dimension.
    assert "partial_sum" in plan


def test_top_customers_break_ties_on_the_lower_id(spark):
    customers = [(i, f"N{i}", None, None, None, "X", None, None, None, None) for i in (5, 3, 9)]
    t = _star(spark, [sale(1, customer=5), sale(2, customer=3), sale(3, customer=9, total="1.00")],
              customers=customers)
    top = questions.top_customers(marts.report_customers(t["star_sale"], t["star_customer"]), k=2)
    assert [(r["rank"], r["customer_id"]) for r in top.collect()] == [(1, 3), (2, 5)]


def test_period_comparison_never_bridges_a_gap(spark):
    t = _star(spark, [sale(1, date="2021-01-05"), sale(2, date="2021-03-05"), sale(3, date="2022-03-01")])
    rows = {(r["year"], r["month"]): (r["prev_month_revenue"], r["prev_year_revenue"])
            for r in questions.period_comparison(marts.report_time(t["star_sale"])).collect()}
    assert rows[(2021, 3)] == (None, None)
    assert rows[(2022, 3)] == (None, 10.0)


def test_correlation_is_null_when_undefined(spark):
    t = _star(spark, [sale(1, product=1, qty=1), sale(2, product=2, qty=5)],
              [product(1, rating="4.0"), product(2, rating="4.0")])
    r = questions.rating_sales_correlation(marts.report_quality(t["star_sale"], t["star_product"])).first()
    assert r["pairs"] == 2 and r["correlation"] is None
    single = _star(spark, [sale(1, product=1)], [product(1)])
    r = questions.rating_sales_correlation(
        marts.report_quality(single["star_sale"], single["star_product"])
    ).first()
    assert r["pairs"] == 1 and r["correlation"] is None


def test_sales_summary_ties_go_to_the_earliest_month(spark):
    t = _star(spark, [sale(1, date="2021-05-01"), sale(2, date="2021-02-01"), sale(3, date=None)])
    r = questions.sales_summary(marts.report_time(t["star_sale"])).first()
    assert (r["fewest_year"], r["fewest_month"], r["most_year"], r["most_month"]) == (2021, 2, 2021, 2)
    assert r["month_count"] == 2 and r["total_revenue"] == 30.0


def test_sales_trends_levels(spark):
    t = _star(spark, [sale(1, date="2021-05-01"), sale(2, date="2021-06-01"), sale(3, date=None)])
    rows = {(r["level"], r["year"], r["month"]): r["order_count"]
            for r in questions.sales_trends(marts.report_time(t["star_sale"])).collect()}
    assert rows == {
        ("month", 2021, 5): 1, ("month", 2021, 6): 1, ("month", None, None): 1,
        ("year", 2021, None): 2, ("year", None, None): 1,
    }


def test_wide_keys_separate_a_crc32_collision(spark):
    # 'plumless' and 'buckeroo' have the same CRC-32 when the other six values are NULL.
    rows = [{"id": "1", "store_name": "plumless"}, {"id": "2", "store_name": "buckeroo"}]
    staging = staging_rows(spark, rows)
    assert star_ops.dim_store(staging).count() == 1
    wide = star_ops.dim_store(staging, wide_keys=True)
    assert wide.count() == 2
    fact = star_ops.fact_sales(staging, wide_keys=True)
    assert fact.join(wide, "store_id").count() == 2
