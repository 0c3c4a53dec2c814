"""Every job with reference SQL returns what the SQL states, at sf0.01."""

from __future__ import annotations

import pytest

from starloom import jobs
from starloom.reference_sql import reference_sql
from tests.compare import assert_same, duck

STATED = [
    "report_products", "report_customers", "report_time", "report_stores", "report_suppliers",
    "report_quality",
    "top_products", "revenue_by_category", "product_rating_summary", "top_customers",
    "customers_by_country", "customer_avg_check", "sales_trends", "period_comparison",
    "monthly_avg_order", "top_stores", "sales_by_geography", "store_avg_check", "top_suppliers",
    "supplier_avg_price", "sales_by_supplier_country", "rating_extremes",
    "rating_sales_correlation", "most_reviewed_products", "sales_summary",
    "dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier", "fact_sales",
    "primary_key_check", "foreign_key_check", "column_length_check", "duplicate_records",
    "store_variant_report", "landing_file_audit", "star_reference_check", "row_count_audit",
    "revenue_reconciliation", "mart_not_null_check", "report_sellers", "customer_variant_report",
    "star_key_check", "supplier_variant_report", "customer_master", "customer_segments", "purchase_cohorts",
    "staging_profile", "report_record_export", "seasonality_index", "products_bought_together", "sales_cube", "star_consolidation",
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", STATED)
def test_job_matches_reference_sql(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, con, reference_sql(name))
