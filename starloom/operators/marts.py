"""The six sales reports ("marts") computed from the star schema.

Every report joins the fact to at most two dimensions with inner joins, so
sales whose key is NULL or unmatched drop out. The fact is aggregated to the
dimension's key *before* the join: partial aggregation collapses hot keys
(the flagship store carries about a tenth of all sales) map-side, and the join
then sees one row per key instead of one row per sale. Sums and means of money
stay in decimal until the final column, which is rounded half up to 2 places
and given as double.

Inputs use the star column names: ``fact`` has sale_id, customer_id,
seller_id, product_id, store_id, supplier_id, sale_date, quantity and
total_price; each dimension has its key and the attributes named in the
report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import full_name, mean_half_up, money

# Report name -> the columns its rows are written sorted by.
REPORT_SORT_KEYS = {
    "report_products": ["category", "product_name"],
    "report_customers": ["country", "customer_id"],
    "report_time": ["year", "month"],
    "report_stores": ["country", "store_name"],
    "report_suppliers": ["country", "supplier_name"],
    "report_quality": ["category", "product_name"],
}

# Report name -> the columns that tell its rows apart.
REPORT_KEYS = {
    "report_products": ["product_name", "category", "avg_rating", "total_reviews"],
    "report_customers": ["customer_id"],
    "report_time": ["year", "month"],
    "report_stores": ["store_id"],
    "report_suppliers": ["supplier_id"],
    "report_quality": ["product_id"],
}


def _sales_per(fact: DataFrame, *keys: str) -> DataFrame:
    """Partial sums of the fact per key: units (when present), exact revenue, counts."""
    units = [F.sum("quantity").alias("_units")] if "quantity" in fact.columns else []
    return fact.groupBy(*keys).agg(
        *units,
        F.sum("total_price").alias("_revenue"),
        F.count("total_price").alias("_priced"),
        F.count(F.lit(1)).alias("_sales"),
    )


def product_sales(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Per sold product id: its attributes and the sums of its sales."""
    sold = _sales_per(fact.where(F.col("product_id").isNotNull()), "product_id")
    attrs = product.select("product_id", "name", "category", "rating", "reviews", "price")
    return sold.join(attrs, "product_id")


def report_products(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Units and revenue per product name, category, rating and review count.

    Equal names with different ratings or review counts are separate rows; equal
    (name, category, rating, reviews) under several product ids share one row.
    """
    return products_from(product_sales(fact, product))


def products_from(sold: DataFrame) -> DataFrame:
    """The product report from the sums of each product or group of equal products."""
    return (
        sold.groupBy("name", "category", "rating", "reviews")
        .agg(F.sum("_units").alias("total_sold"), F.sum("_revenue").alias("_revenue"))
        .select(
            F.col("name").alias("product_name"),
            "category",
            F.col("total_sold").cast("bigint").alias("total_sold"),
            money(F.col("_revenue")).alias("revenue"),
            F.col("rating").cast("double").alias("avg_rating"),
            F.col("reviews").cast("bigint").alias("total_reviews"),
        )
    )


def report_customers(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Spend, mean sale and number of sales per customer id with a sale."""
    return customers_from(
        _sales_per(fact.where(F.col("customer_id").isNotNull()), "customer_id"), customer
    )


def customers_from(spent: DataFrame, customer: DataFrame) -> DataFrame:
    """The customer report from the sums of each customer id."""
    attrs = customer.select(
        "customer_id", full_name("first_name", "last_name").alias("full_name"), "country"
    )
    return spent.join(attrs, "customer_id").select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "full_name",
        "country",
        money(F.col("_revenue")).alias("total_spent"),
        mean_half_up(F.col("_revenue"), F.col("_priced")).alias("avg_check"),
        F.col("_sales").alias("order_count"),
    )


def report_time(fact: DataFrame) -> DataFrame:
    """Revenue, mean sale and number of sales per calendar month.

    Undated sales form one row with NULL year and month; months without sales
    are absent.
    """
    dated = fact.select(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), "total_price"
    )
    return months_from(_sales_per(dated, "year", "month"))


def months_from(per_month: DataFrame) -> DataFrame:
    """The monthly report from the sums of each year and month."""
    return per_month.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        money(F.col("_revenue")).alias("total_revenue"),
        mean_half_up(F.col("_revenue"), F.col("_priced")).alias("avg_order"),
        F.col("_sales").alias("order_count"),
    )


def report_stores(fact: DataFrame, store: DataFrame) -> DataFrame:
    """Revenue, mean sale and number of sales per store id with a sale."""
    return stores_from(_sales_per(fact.where(F.col("store_id").isNotNull()), "store_id"), store)


def stores_from(sold: DataFrame, store: DataFrame) -> DataFrame:
    """The store report from the sums of each store id."""
    attrs = store.select("store_id", F.col("name").alias("store_name"), "city", "country")
    return sold.join(attrs, "store_id").select(
        F.col("store_id").cast("bigint").alias("store_id"),
        "store_name",
        "city",
        "country",
        money(F.col("_revenue")).alias("revenue"),
        mean_half_up(F.col("_revenue"), F.col("_priced")).alias("avg_check"),
        F.col("_sales").alias("order_count"),
    )


def report_suppliers(fact: DataFrame, supplier: DataFrame, product: DataFrame) -> DataFrame:
    """Revenue, mean list price of the products sold, and sales per supplier.

    The list price is averaged over sales, each sale counting once: two sales of
    a 10.00 product and one of a 40.00 product give 20.00.
    """
    priced = (
        fact.where(F.col("supplier_id").isNotNull() & F.col("product_id").isNotNull())
        .select("supplier_id", "product_id", "total_price")
        .join(product.select("product_id", "price"), "product_id")
    )
    per_supplier = priced.groupBy("supplier_id").agg(
        F.sum("total_price").alias("_revenue"),
        F.sum("price").alias("_price_sum"),
        F.count("price").alias("_priced"),
        F.count(F.lit(1)).alias("_sales"),
    )
    return suppliers_from(per_supplier, supplier)


def suppliers_from(per_supplier: DataFrame, supplier: DataFrame) -> DataFrame:
    """The supplier report from the sums of each supplier id; ``_priced`` counts list prices."""
    attrs = supplier.select("supplier_id", F.col("name").alias("supplier_name"), "country")
    return per_supplier.join(attrs, "supplier_id").select(
        F.col("supplier_id").cast("bigint").alias("supplier_id"),
        "supplier_name",
        "country",
        money(F.col("_revenue")).alias("revenue"),
        mean_half_up(F.col("_price_sum"), F.col("_priced")).alias("avg_product_price"),
        F.col("_sales").alias("order_count"),
    )


def report_quality(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Rating, review count and units sold per sold product id."""
    return quality_from(product_sales(fact, product))


def quality_from(sold: DataFrame) -> DataFrame:
    """The quality report from the units and attributes of each product id."""
    return sold.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("name").alias("product_name"),
        "category",
        F.col("rating").cast("double").alias("rating"),
        F.col("reviews").cast("bigint").alias("total_reviews"),
        F.col("_units").cast("bigint").alias("total_sold"),
    )


def report_sellers(fact: DataFrame, seller: DataFrame) -> DataFrame:
    """Revenue, mean sale and number of sales per seller id with a sale.

    The seller dimension is built with the star but none of the six reports
    reads it; this report answers who sells. Keys are never merged: the
    online-orders seller under several ids gives several rows.
    """
    sold = _sales_per(fact.where(F.col("seller_id").isNotNull()), "seller_id")
    attrs = seller.select(
        "seller_id", full_name("first_name", "last_name").alias("full_name"), "country"
    )
    return sold.join(attrs, "seller_id").select(
        F.col("seller_id").cast("bigint").alias("seller_id"),
        "full_name",
        "country",
        money(F.col("_revenue")).alias("revenue"),
        mean_half_up(F.col("_revenue"), F.col("_priced")).alias("avg_check"),
        F.col("_sales").alias("order_count"),
    )


def all_reports(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six reports from a star given as {table: DataFrame}.

    Accepts either naming of the star tables: ``fact_sales``/``dim_*`` as the
    builder writes them, or ``star_sale``/``star_*`` as a warehouse holds them.
    """
    t = star_aliases(star)
    return {
        "report_products": report_products(t["fact"], t["product"]),
        "report_customers": report_customers(t["fact"], t["customer"]),
        "report_time": report_time(t["fact"]),
        "report_stores": report_stores(t["fact"], t["store"]),
        "report_suppliers": report_suppliers(t["fact"], t["supplier"], t["product"]),
        "report_quality": report_quality(t["fact"], t["product"]),
    }


def star_aliases(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The star's tables by role: fact, customer, product, store and supplier."""
    names = {
        "fact": ("fact_sales", "star_sale"),
        "customer": ("dim_customer", "star_customer"),
        "product": ("dim_product", "star_product"),
        "store": ("dim_store", "star_store"),
        "supplier": ("dim_supplier", "star_supplier"),
    }
    out = {}
    for role, candidates in names.items():
        for name in candidates:
            if name in star:
                out[role] = star[name]
                break
        else:
            raise KeyError(f"star has no {' or '.join(candidates)} table")
    return out
