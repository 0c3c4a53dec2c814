"""Audits across tables: row counts, revenue reconciliation, dashboard counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import cents


def row_count_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table, repeated rows counted each time."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _totals(source: str, df: DataFrame, revenue=None, units=None, sales=None) -> DataFrame:
    def total(c, cast):
        return F.sum(c).cast(cast) if c is not None else F.lit(None).cast(cast)

    return df.agg(
        total(revenue, "double").alias("revenue"),
        total(units, "bigint").alias("units"),
        total(sales, "bigint").alias("sales"),
    ).select(F.lit(source).alias("source"), "revenue", "units", "sales")


def revenue_reconciliation(fact: DataFrame, reports: dict[str, DataFrame]) -> DataFrame:
    """Revenue, units and sale counts of the fact against each report.

    Report money is summed exactly in cents. ``report_time`` must equal the fact
    in revenue and sales; the others are lower by sales whose reference is NULL
    or unmatched.
    """
    r = reports
    rows = [
        _totals("star_sale", fact, F.col("total_price"), F.col("quantity"), F.lit(1)).fillna(0, ["sales"]),
        _totals("report_products", r["report_products"], cents(F.col("revenue")), F.col("total_sold")),
        _totals("report_quality", r["report_quality"], units=F.col("total_sold")),
        _totals(
            "report_customers", r["report_customers"], cents(F.col("total_spent")),
            sales=F.col("order_count"),
        ),
        _totals(
            "report_time", r["report_time"], cents(F.col("total_revenue")),
            sales=F.col("order_count"),
        ),
        _totals(
            "report_stores", r["report_stores"], cents(F.col("revenue")), sales=F.col("order_count")
        ),
        _totals(
            "report_suppliers", r["report_suppliers"], cents(F.col("revenue")),
            sales=F.col("order_count"),
        ),
    ]
    return reduce(DataFrame.unionByName, rows)


_REVENUE_COLUMNS = ("revenue", "total_revenue", "total_spent")


def report_totals(reports: dict[str, DataFrame]) -> DataFrame:
    """Per report: its rows, and its revenue, units and sales in total.

    A total is NULL when the report has no such column, or no value in it.
    """
    totals = []
    for name, df in reports.items():
        revenue = [cents(F.col(c)) for c in _REVENUE_COLUMNS if c in df.columns]
        columns = {"revenue": revenue, "units": [F.col(c) for c in ("total_sold",) if c in df.columns],
                   "sales": [F.col(c) for c in ("order_count",) if c in df.columns]}
        sums = [
            F.sum(found[0] if found else F.lit(None)).cast("double" if c == "revenue" else "bigint").alias(c)
            for c, found in columns.items()
        ]
        totals.append(df.agg(F.count(F.lit(1)).alias("row_count"), *sums).select(F.lit(name).alias("mart_name"), "row_count", *columns))
    return reduce(DataFrame.unionByName, totals)


def customers_by_country_approx(
    fact: DataFrame, customer: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Approximate distinct buying customers per customer country.

    The fact is first reduced to its distinct customer ids, partially in each
    task, so a customer id carried by a large share of the sales (a guest
    account) collapses before the join instead of skewing it; the reduced side
    is already partitioned by customer id for the join. A HyperLogLog++ sketch
    per country is then built map-side and merged after a shuffle of one small
    sketch per country and task. The default relative standard deviation of 1%
    keeps estimates well inside a 5% error.
    """
    buyers = fact.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return (
        buyers.join(customer.select("customer_id", "country"), "customer_id")
        .groupBy("country")
        .agg(
            F.approx_count_distinct("customer_id", rsd=relative_error)
            .cast("double")
            .alias("approx_customers")
        )
    )


def tables_match(tables: dict[str, DataFrame], expected: dict[str, DataFrame]) -> DataFrame:
    """Per table: its row count and whether its rows equal ``expected``'s as multisets.

    Rows of both sides are grouped once by all columns, counting one side up and
    the other down, so a doubled table never passes for the original.
    """
    rows = []
    for name, df in tables.items():
        sides = df.withColumn("_side", F.lit(1)).unionByName(expected[name].withColumn("_side", F.lit(-1)))
        distinct = sides.groupBy(*df.columns).agg(
            F.count_if(F.col("_side") == 1).alias("_own"), F.sum("_side").alias("_surplus")
        )
        rows.append(
            distinct.agg(
                F.coalesce(F.sum("_own"), F.lit(0)).alias("row_count"),
                (F.count_if(F.col("_surplus") != 0) == 0).alias("rows_as_clean"),
            ).select(F.lit(name).alias("table_name"), "row_count", "rows_as_clean")
        )
    return reduce(DataFrame.unionByName, rows)
