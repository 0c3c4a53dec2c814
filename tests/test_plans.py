"""Physical plans: no Python in the hot path, pruned scans, no needless shuffles."""

from __future__ import annotations

import pytest

from starloom import jobs
from starloom.operators import marts
from starloom.sources.tables import read_star
from tests.plans import plan_text

ALL_BATCH_JOBS = [
    "report_products", "report_customers", "report_time", "report_stores", "report_suppliers",
    "report_quality", "top_products", "customers_by_country", "sales_trends", "period_comparison",
    "dim_customer", "dim_product", "dim_store", "fact_sales", "primary_key_check",
    "foreign_key_check", "column_length_check", "duplicate_records", "store_variant_report",
    "landing_file_audit", "star_reference_check", "customers_by_country_approx",
    "rating_sales_correlation", "sales_summary",
]


@pytest.mark.parametrize("name", ALL_BATCH_JOBS)
def test_no_python_udf(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_build_has_no_shuffle(spark, sf0001):
    plan = plan_text(jobs.fact_sales(spark, sf0001))
    assert "Exchange" not in plan


def test_top_lists_plan_as_take_ordered(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_text(jobs.top_customers(spark, sf0001))


def test_monthly_report_reads_only_the_columns_it_needs(spark, sf0001):
    plan = plan_text(jobs.report_time(spark, sf0001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan and "customer_id" not in scan[0] and "quantity" not in scan[0]
    assert "sale_date" in scan[0] and "total_price" in scan[0]


def test_product_report_does_not_read_descriptions(spark, sf0001):
    plan = plan_text(jobs.report_products(spark, sf0001))
    assert "description" not in "".join(l for l in plan.splitlines() if "ReadSchema" in l)


def test_scale_settings_grow_with_the_input():
    from starloom.session import scale_conf

    small = scale_conf(10 * 2**30, executors=4, cores_per_executor=4)
    big = scale_conf(100 * 2**40, executors=1000, cores_per_executor=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 40
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_approximate_count_reduces_the_fact_before_the_join(spark, sf0001):
    plan = plan_text(jobs.customers_by_country_approx(spark, sf0001))
    join_at = plan.index("Join")
    assert "HashAggregate" in plan[join_at:]


def test_reports_read_only_their_columns_of_the_fact(spark, sf0001):
    star = read_star(spark, sf0001)
    for name, report in marts.all_reports(star).items():
        scans = [line for line in plan_text(report, "simple").splitlines() if "FileScan parquet" in line and "sale_id" in line]
        assert not scans, name
