"""Questions answered from the reports: top lists, roll-ups, trends.

Each function takes the report it is answered from and returns a DataFrame.
Top lists break ties on the entity id, ascending, and rank NULL measures last;
they plan as ``TakeOrderedAndProject``, so each task keeps only its best ``k``
rows and only ``k`` rows per task reach the final sort. Roll-ups of money turn
the report's doubles back into exact cents before summing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import cents


def _top(df: DataFrame, k: int, order: list[Column], columns: list[str]) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``."""
    best = df.orderBy(*order).limit(k)
    # The window sees only the k rows left after the limit.
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), *columns)


def top_products(quality: DataFrame, k: int = 10) -> DataFrame:
    """Best sellers by units sold, from the product quality report."""
    return _top(
        quality,
        k,
        [F.desc_nulls_last("total_sold"), F.asc("product_id")],
        ["product_id", "product_name", "category", "total_sold"],
    )


def revenue_by_category(products: DataFrame) -> DataFrame:
    """Revenue (exact in cents) and units per product category."""
    return products.groupBy("category").agg(
        F.sum(cents(F.col("revenue"))).cast("double").alias("revenue"),
        F.sum("total_sold").cast("bigint").alias("units"),
    )


def product_rating_summary(quality: DataFrame) -> DataFrame:
    """Mean rating, summed reviews and product count per name and category."""
    return quality.groupBy("product_name", "category").agg(
        F.avg("rating").alias("avg_rating"),
        F.sum("total_reviews").cast("bigint").alias("total_reviews"),
        F.count(F.lit(1)).alias("product_count"),
    )


def top_customers(customers: DataFrame, k: int = 10) -> DataFrame:
    """Customers with the highest total spend."""
    return _top(
        customers,
        k,
        [F.desc_nulls_last("total_spent"), F.asc("customer_id")],
        ["customer_id", "full_name", "country", "total_spent", "order_count"],
    )


def customers_by_country(customers: DataFrame) -> DataFrame:
    """Number and share of buying customers per country.

    The total is a scalar subquery over the rows per country. It has the plan of
    the result itself, so both share the shuffle of the sales, which are read once.
    """
    per_country = customers.groupBy("country").agg(F.count(F.lit(1)).alias("customer_count"))
    total = per_country.select(F.sum("customer_count")).scalar()
    return per_country.select(
        "country",
        "customer_count",
        (F.col("customer_count") / total).cast("double").alias("share"),
    )


def customer_avg_check(customers: DataFrame) -> DataFrame:
    """Mean sale value per buying customer."""
    return customers.select("customer_id", "full_name", "avg_check", "order_count")


def sales_trends(months: DataFrame) -> DataFrame:
    """Monthly rows and yearly roll-ups, with a ``level`` marker.

    One grouping-sets aggregation produces both levels; ``grouping_id`` tells a
    yearly total from the month row of undated sales, whose year is also NULL.
    """
    rolled = months.groupingSets([["year", "month"], ["year"]], "year", "month").agg(
        F.sum(cents(F.col("total_revenue"))).alias("_revenue"),
        F.sum("order_count").alias("_orders"),
        F.grouping_id().alias("_gid"),
    )
    return rolled.select(
        F.when(F.col("_gid") == 0, F.lit("month")).otherwise(F.lit("year")).alias("level"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("_revenue").cast("double").alias("total_revenue"),
        F.col("_orders").cast("bigint").alias("order_count"),
    )


def period_comparison(months: DataFrame) -> DataFrame:
    """Each month against the month before and the same month a year before.

    Every month hands its revenue to itself, the next month and the same month a
    year on, by the index ``year * 12 + month - 1``. One grouping then replaces
    two joins, and a missing month gives NULL rather than an earlier month's value.
    """
    dated = months.where(F.col("year").isNotNull() & F.col("month").isNotNull()).select(
        "year", "month", "total_revenue",
        F.explode(F.array(F.lit(0), F.lit(1), F.lit(12))).alias("_ahead"),
    )

    def value(column: str, ahead: int) -> Column:
        return F.max(F.when(F.col("_ahead") == ahead, F.col(column)))

    return (
        dated.groupBy((F.col("year") * 12 + F.col("month") - 1 + F.col("_ahead")).alias("_idx"))
        .agg(
            value("year", 0).alias("year"),
            value("month", 0).alias("month"),
            value("total_revenue", 0).alias("total_revenue"),
            value("total_revenue", 1).alias("prev_month_revenue"),
            value("total_revenue", 12).alias("prev_year_revenue"),
        )
        .where(F.col("year").isNotNull())
        .drop("_idx")
    )


def monthly_avg_order(months: DataFrame) -> DataFrame:
    """Mean sale value per month, the undated row included."""
    return months.select("year", "month", "avg_order", "order_count")


def top_stores(stores: DataFrame, k: int = 5) -> DataFrame:
    """Stores with the highest revenue."""
    return _top(
        stores,
        k,
        [F.desc_nulls_last("revenue"), F.asc("store_id")],
        ["store_id", "store_name", "city", "country", "revenue", "order_count"],
    )


def sales_by_geography(stores: DataFrame) -> DataFrame:
    """Revenue, sales and store count per (country, city) and per country."""
    rolled = stores.groupingSets([["country", "city"], ["country"]], "country", "city").agg(
        F.sum(cents(F.col("revenue"))).alias("_revenue"),
        F.sum("order_count").alias("_orders"),
        F.count(F.lit(1)).alias("store_count"),
        F.grouping_id().alias("_gid"),
    )
    return rolled.select(
        F.when(F.col("_gid") == 0, F.lit("city")).otherwise(F.lit("country")).alias("level"),
        "country",
        "city",
        F.col("_revenue").cast("double").alias("revenue"),
        F.col("_orders").cast("bigint").alias("order_count"),
        "store_count",
    )


def store_avg_check(stores: DataFrame) -> DataFrame:
    """Mean sale value per store with sales."""
    return stores.select("store_id", "store_name", "avg_check", "order_count")


def top_suppliers(suppliers: DataFrame, k: int = 5) -> DataFrame:
    """Suppliers with the highest revenue."""
    return _top(
        suppliers,
        k,
        [F.desc_nulls_last("revenue"), F.asc("supplier_id")],
        ["supplier_id", "supplier_name", "country", "revenue", "order_count"],
    )


def supplier_avg_price(suppliers: DataFrame) -> DataFrame:
    """Mean list price of the products each supplier sold, once per sale."""
    return suppliers.select("supplier_id", "supplier_name", "avg_product_price", "order_count")


def sales_by_supplier_country(suppliers: DataFrame) -> DataFrame:
    """Revenue, sales and supplier count per supplier country."""
    return suppliers.groupBy("country").agg(
        F.sum(cents(F.col("revenue"))).cast("double").alias("revenue"),
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.count(F.lit(1)).alias("supplier_count"),
    )


def rating_extremes(quality: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest- and ``k`` lowest-rated sold products, labelled."""
    rated = quality.where(F.col("rating").isNotNull())
    columns = ["product_id", "product_name", "category", "rating", "total_sold"]
    highest = _top(rated, k, [F.desc("rating"), F.asc("product_id")], columns)
    lowest = _top(rated, k, [F.asc("rating"), F.asc("product_id")], columns)
    return highest.select(F.lit("highest").alias("extreme"), "*").unionByName(
        lowest.select(F.lit("lowest").alias("extreme"), "*")
    )


def rating_sales_correlation(quality: DataFrame) -> DataFrame:
    """Pearson correlation of rating and units sold over sold products.

    NULL, without an error, for fewer than two pairs or a constant side.
    """
    pairs = quality.where(F.col("rating").isNotNull() & F.col("total_sold").isNotNull()).select(
        F.col("rating").cast("double").alias("x"), F.col("total_sold").cast("double").alias("y")
    )
    r = F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y"))
    # A constant side has no correlation; its deviation need not come out as exactly 0.
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    r = F.when(varies, r)
    # Clamp rounding noise into [-1, 1]; least/greatest skip NULLs, so keep NULL apart.
    clamped = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return pairs.agg(F.count(F.lit(1)).alias("pairs"), clamped.alias("correlation"))


def most_reviewed_products(quality: DataFrame, k: int = 10) -> DataFrame:
    """Sold products with the most reviews."""
    return _top(
        quality,
        k,
        [F.desc_nulls_last("total_reviews"), F.asc("product_id")],
        ["product_id", "product_name", "category", "total_reviews", "rating"],
    )


def sales_summary(months: DataFrame) -> DataFrame:
    """Total revenue, months covered, and the months with fewest and most sales.

    Ties go to the earliest month. One global aggregation, partial per task.
    """
    dated = F.col("year").isNotNull() & F.col("month").isNotNull()
    month = F.struct("year", "month", "order_count")
    fewest = F.min_by(
        F.when(dated, month), F.when(dated, F.struct("order_count", "year", "month"))
    )
    most = F.min_by(
        F.when(dated, month), F.when(dated, F.struct((-F.col("order_count")), "year", "month"))
    )
    s = months.agg(
        F.sum(cents(F.col("total_revenue"))).cast("double").alias("total_revenue"),
        F.count(F.when(dated, F.lit(1))).alias("month_count"),
        fewest.alias("_fewest"),
        most.alias("_most"),
    )
    return s.select(
        "total_revenue",
        "month_count",
        F.col("_fewest.year").cast("int").alias("fewest_year"),
        F.col("_fewest.month").cast("int").alias("fewest_month"),
        F.col("_fewest.order_count").cast("bigint").alias("fewest_orders"),
        F.col("_most.year").cast("int").alias("most_year"),
        F.col("_most.month").cast("int").alias("most_month"),
        F.col("_most.order_count").cast("bigint").alias("most_orders"),
    )


def seasonality_index(report_time: DataFrame) -> DataFrame:
    """Per calendar month, its revenue next to an average month of the same year.

    Only years with revenue in all twelve months count, each with the same
    weight, so the twelve indexes sum to 12. Without a full year there are no rows.
    """
    months = report_time.where(F.col("year").isNotNull())
    average = (F.sum(cents(F.col("total_revenue"))).cast("double") / 12).alias("_average")
    years = months.groupBy("year").agg(average, F.count("total_revenue").alias("_months")).where("_months = 12 AND _average > 0")
    ratio = F.col("total_revenue") / F.col("_average")
    return months.join(years, "year").groupBy("month").agg(
        F.count(F.lit(1)).alias("year_count"), F.avg(ratio).alias("seasonal_index"),
        F.min(ratio).alias("lowest_ratio"), F.max(ratio).alias("highest_ratio"))
