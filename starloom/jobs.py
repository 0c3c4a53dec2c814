"""Jobs: one function per report, question, check and pipeline.

Each job takes a ``SparkSession`` and the folder holding the warehouse tables
(``sale_records``, ``star_*``, ``table_columns``, one ``<name>.parquet`` each)
and returns a DataFrame. Jobs that write tables put them in a table store; see
``starloom.sources.store.job_store`` for where that store lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import audit, baskets, checks, cube, marts, persons, questions
from starloom.operators import star as star_ops
from starloom.operators.profile import profile
from starloom.operators.staging import EXPORT_COLUMNS, staging_from_records
from starloom.plans import customer_master as master_load
from starloom.plans import consolidation, declare, marts_load, record_export, star_load
from starloom.sources.catalog import Catalog
from starloom.sources.store import job_store
from starloom.sources.tables import read_star, read_table

QUARANTINE_TABLE = "quarantine_cast_failures"
TYPED_TABLE = "typed_staging"


def _star(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return read_star(spark, tables_dir, names)


def _staging(spark: SparkSession, tables_dir: str, keep_source: bool = False) -> DataFrame:
    return staging_from_records(read_table(spark, tables_dir, "sale_records"), keep_source)


# Reports ------------------------------------------------------------------------------


def report_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per product name, category, rating and review count."""
    t = _star(spark, tables_dir, "star_sale", "star_product")
    return marts.report_products(t["star_sale"], t["star_product"])


def report_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, mean sale and number of sales per buying customer id."""
    t = _star(spark, tables_dir, "star_sale", "star_customer")
    return marts.report_customers(t["star_sale"], t["star_customer"])


def report_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, mean sale and number of sales per calendar month."""
    return marts.report_time(read_table(spark, tables_dir, "star_sale"))


def report_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, mean sale and number of sales per store id."""
    t = _star(spark, tables_dir, "star_sale", "star_store")
    return marts.report_stores(t["star_sale"], t["star_store"])


def report_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, mean list price over sales and number of sales per supplier id."""
    t = _star(spark, tables_dir, "star_sale", "star_supplier", "star_product")
    return marts.report_suppliers(t["star_sale"], t["star_supplier"], t["star_product"])


def report_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating, review count and units sold per sold product id."""
    t = _star(spark, tables_dir, "star_sale", "star_product")
    return marts.report_quality(t["star_sale"], t["star_product"])


def report_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, mean sale and number of sales per seller id."""
    t = _star(spark, tables_dir, "star_sale", "star_seller")
    return marts.report_sellers(t["star_sale"], t["star_seller"])


# Questions ----------------------------------------------------------------------------


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling product ids by units."""
    return questions.top_products(report_quality(spark, tables_dir))


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and units per product category."""
    return questions.revenue_by_category(report_products(spark, tables_dir))


def product_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating, total reviews and product count per product name and category."""
    return questions.product_rating_summary(report_quality(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customer ids with the highest spend."""
    return questions.top_customers(report_customers(spark, tables_dir))


def customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and share of buying customers per country."""
    return questions.customers_by_country(report_customers(spark, tables_dir))


def customer_avg_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sale value per buying customer."""
    return questions.customer_avg_check(report_customers(spark, tables_dir))


def sales_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly and yearly revenue and sales, with a level marker."""
    return questions.sales_trends(report_time(spark, tables_dir))


def period_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue against the month before and the same month a year before."""
    return questions.period_comparison(report_time(spark, tables_dir))


def monthly_avg_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sale value per calendar month."""
    return questions.monthly_avg_order(report_time(spark, tables_dir))


def top_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five stores with the highest revenue."""
    return questions.top_stores(report_stores(spark, tables_dir))


def sales_by_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store revenue and sales per city within country, and per country."""
    return questions.sales_by_geography(report_stores(spark, tables_dir))


def store_avg_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sale value per store with sales."""
    return questions.store_avg_check(report_stores(spark, tables_dir))


def top_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five suppliers with the highest revenue."""
    return questions.top_suppliers(report_suppliers(spark, tables_dir))


def supplier_avg_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean list price of the products each supplier sold, once per sale."""
    return questions.supplier_avg_price(report_suppliers(spark, tables_dir))


def sales_by_supplier_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and sales per supplier country."""
    return questions.sales_by_supplier_country(report_suppliers(spark, tables_dir))


def rating_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest- and ten lowest-rated sold products."""
    return questions.rating_extremes(report_quality(spark, tables_dir))


def rating_sales_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of rating and units sold over sold products."""
    return questions.rating_sales_correlation(report_quality(spark, tables_dir))


def most_reviewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sold products with the most reviews."""
    return questions.most_reviewed_products(report_quality(spark, tables_dir))


def sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total revenue, months covered, and the months with the fewest and most sales."""
    return questions.sales_summary(report_time(spark, tables_dir))


def customers_by_country_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct buying customers per country, from sketches."""
    t = _star(spark, tables_dir, "star_sale", "star_customer")
    return audit.customers_by_country_approx(t["star_sale"], t["star_customer"])


def seasonality_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each calendar month's revenue against an average month of its year."""
    return questions.seasonality_index(report_time(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers scored by how recently, how often and how much they bought."""
    t = _star(spark, tables_dir, "star_sale", "star_customer")
    return persons.segments(t["star_sale"], t["star_customer"])


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names that the same persons buy, with confidence and lift."""
    t = _star(spark, tables_dir, "star_sale", "star_customer", "star_product")
    return baskets.bought_together(t["star_sale"], t["star_customer"], t["star_product"])


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units, sales and buyers for every combination of year, category and countries."""
    t = _star(spark, tables_dir, "star_sale", "star_customer", "star_product", "star_store")
    return cube.sales_cube(t["star_sale"], t["star_customer"], t["star_product"], t["star_store"])


def purchase_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers come back, by month of first purchase and months since."""
    t = _star(spark, tables_dir, "star_sale", "star_customer")
    return persons.cohorts(t["star_sale"], t["star_customer"])


# Star builders from the exported records ------------------------------------------------


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension built from the exported records."""
    return star_ops.dim_customer(_staging(spark, tables_dir))


def dim_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seller dimension built from the exported records."""
    return star_ops.dim_seller(_staging(spark, tables_dir))


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed product dimension built from the exported records."""
    return star_ops.dim_product(_staging(spark, tables_dir))


def dim_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store dimension, keyed by attribute checksum, from the exported records."""
    return star_ops.dim_store(_staging(spark, tables_dir))


def dim_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supplier dimension, keyed by attribute checksum, from the exported records."""
    return star_ops.dim_supplier(_staging(spark, tables_dir))


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact built from the exported records, one row per record."""
    return star_ops.fact_sales(_staging(spark, tables_dir))


# Checks and audits ---------------------------------------------------------------------


def primary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys in the exported records that would break the star's primary keys."""
    return checks.primary_key_violations(_staging(spark, tables_dir))


def foreign_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales in the exported records whose references name no record."""
    return checks.foreign_key_violations(_staging(spark, tables_dir))


def column_length_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported values too long for the declared column they load into."""
    staging = _staging(spark, tables_dir, keep_source=True)
    return checks.column_length_violations(staging, read_table(spark, tables_dir, "table_columns"))


def staging_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, distinct, shortest, longest and most frequent values of every exported column."""
    return profile(_staging(spark, tables_dir), EXPORT_COLUMNS)


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported records delivered more than once."""
    return checks.duplicate_records(_staging(spark, tables_dir, keep_source=True))


def store_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores under several keys only through case or spacing."""
    return checks.store_variants(_staging(spark, tables_dir))


def supplier_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers under several keys only through case or spacing."""
    return checks.supplier_variants(_staging(spark, tables_dir))


def customer_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People recorded under several customer ids."""
    t = _star(spark, tables_dir, "star_sale", "star_customer")
    return checks.customer_variants(t["star_sale"], t["star_customer"])


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: accepted, file number, record count and id range."""
    return checks.landing_file_audit(read_table(spark, tables_dir, "sale_records"))


def star_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales in the stored star whose keys have no dimension row."""
    return checks.star_reference_violations(read_star(spark, tables_dir))


def star_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated or NULL primary keys in the stored star."""
    return checks.star_key_violations(read_star(spark, tables_dir))


def row_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the stored star tables and the six reports."""
    star = read_star(spark, tables_dir)
    return audit.row_count_audit({**star, **marts.all_reports(star)})


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and sales of the fact against each report."""
    star = read_star(spark, tables_dir)
    return audit.revenue_reconciliation(star["star_sale"], marts.all_reports(star))


def mart_not_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs in report columns declared non-nullable."""
    star = read_star(spark, tables_dir)
    return checks.mart_null_counts(
        marts.all_reports(star), read_table(spark, tables_dir, "table_columns")
    )


# Pipelines that write tables ----------------------------------------------------------------


def build_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check and write the star built from the exported records; return the fact."""
    store = job_store(spark, "build_star")
    star = star_load.build_star(
        _staging(spark, tables_dir), store, read_table(spark, tables_dir, "table_columns")
    )
    return star["fact_sales"]


def build_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the six reports of the stored star, sorted; return their row counts."""
    store = job_store(spark, "build_marts")
    catalog = Catalog.from_frame(read_table(spark, tables_dir, "table_columns"))
    return marts_load.build_marts(read_star(spark, tables_dir), store, catalog)


def customer_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one master record per person and the map of customer ids; return the records."""
    return master_load.write_customer_master(read_table(spark, tables_dir, "star_customer"), job_store(spark, "customer_master"))


def star_consolidation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the star with one row per customer, seller, product, store and supplier; return the fact."""
    return consolidation.consolidate_star(read_star(spark, tables_dir), job_store(spark, "star_consolidation"))


def report_record_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the six reports as keyed field-value records; return them."""
    return record_export.export_records(marts.all_reports(read_star(spark, tables_dir)), job_store(spark, "report_record_export"))


def declare_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the declared tables in a fresh store; return their columns."""
    store = job_store(spark, "declare_tables")
    catalog = Catalog.from_frame(read_table(spark, tables_dir, "table_columns"))
    return declare.declare_tables(catalog, store)


def mart_sorted_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the store report sorted by its declared key; read it back with positions."""
    store = job_store(spark, "mart_sorted_export")
    catalog = Catalog.from_frame(read_table(spark, tables_dir, "table_columns"))
    return marts_load.sorted_export(
        report_stores(spark, tables_dir), store, "report_stores", catalog.sort_key("report_stores")
    )


def staging_cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the typed rows, and write the values that fail their rule to a quarantine table."""
    store = job_store(spark, "staging_cast_failures")
    staging = _staging(spark, tables_dir, keep_source=True)
    store.write_all({QUARANTINE_TABLE: checks.cast_failures(staging), TYPED_TABLE: checks.typed_rows(staging)})
    return store.read(QUARANTINE_TABLE)
