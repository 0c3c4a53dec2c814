"""Keep the six stored reports current as sales arrive and are corrected.

Next to each report its sums are stored: per group the number of sales, and for
quantities, sale totals and list prices the exact sum and the number of values
behind it. A delivery is compared with the stored sales first. Sales that are
there already, unchanged, take no part, so the same delivery again changes
nothing. The others are added to their groups, and what they replace is taken
off. Only groups touched by this are read, computed anew and written, as changes
of the stored tables; a group that is left without sales is removed. All tables
change in one commit. Work and writes thus follow the size of the delivery; the
stored sales are read in one scan that is filtered by the delivered ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators import marts
from starloom.operators.marts import REPORT_KEYS, REPORT_SORT_KEYS
from starloom.sources.store import REMOVED, TableStore
from starloom.sources.tables import stored, stored_all

SALES = "refreshed_sales"
SALE_COLUMNS = ["sale_id", "customer_id", "product_id", "store_id", "supplier_id", "sale_date", "quantity", "total_price"]

# Report -> the same columns in the table of its sums.
SUM_KEYS = {**REPORT_KEYS, "report_products": ["name", "category", "rating", "reviews"]}
_VALUES = ["quantity", "total_price", "price"]


def _sums_table(report: str) -> str:
    return f"sums_{report}"


def _add_up(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Signed sums of sale rows, or of sums, per key."""
    measures = [f"{kind}_{v}" for v in _VALUES for kind in ("sum", "count")]
    return rows.groupBy(*keys).agg(
        F.sum("sales").alias("sales"),
        *(F.sum(m).cast("decimal(20,2)" if m.startswith("sum") else "bigint").alias(m) for m in measures),
    )


def _sums(sales: DataFrame, star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per report, the sums of ``sales`` by its keys; ``sign`` is 1 for sales that count and -1 for those that no longer do."""
    product = star["product"].select("product_id", "name", "category", "rating", "reviews", "price")
    sign = F.col("sign")

    def measures(price: Column) -> list[Column]:
        values = {"quantity": F.col("quantity"), "total_price": F.col("total_price"), "price": price}
        return [sign.alias("sales")] + [
            c for name, v in values.items() for c in (
                F.coalesce(sign * v, F.lit(0)).cast("decimal(12,2)").alias(f"sum_{name}"),
                F.when(v.isNotNull(), sign).otherwise(0).alias(f"count_{name}"))
        ]

    def per(*keys: Column, rows: DataFrame = sales, price: Column = F.lit(None).cast("decimal(10,2)")) -> DataFrame:
        names = [f"key{i}" for i in range(len(keys))]
        keyed = rows.select(*(k.alias(n) for k, n in zip(keys, names)), *measures(price))
        return _add_up(keyed, names)

    def known(sums: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
        return sums.withColumnRenamed("key0", key).join(dimension.select(key), key, "left_semi")

    per_product = per(F.col("product_id")).withColumnRenamed("key0", "product_id").join(product.drop("price"), "product_id")
    sold_products = sales.where(F.col("supplier_id").isNotNull()).join(product.select("product_id", "price"), "product_id")
    return {
        "report_products": _add_up(per_product, SUM_KEYS["report_products"]),
        "report_customers": known(per(F.col("customer_id")), star["customer"], "customer_id"),
        "report_time": per(F.year("sale_date"), F.month("sale_date")).withColumnsRenamed({"key0": "year", "key1": "month"}),
        "report_stores": known(per(F.col("store_id")), star["store"], "store_id"),
        "report_suppliers": known(per(F.col("supplier_id"), rows=sold_products, price=F.col("price")), star["supplier"], "supplier_id"),
        "report_quality": per_product.drop("name", "category", "rating", "reviews"),
    }


def _report_rows(sums: dict[str, DataFrame], star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The report rows of all groups in ``sums``."""
    def partials(report: str) -> DataFrame:
        return sums[report].select(
            *SUM_KEYS[report],
            F.when(F.col("count_quantity") > 0, F.col("sum_quantity")).cast("bigint").alias("_units"),
            F.when(F.col("count_total_price") > 0, F.col("sum_total_price")).alias("_revenue"),
            F.col("count_total_price").alias("_priced"),
            F.col("sales").alias("_sales"),
            F.col("sum_price").alias("_price_sum"),
            F.col("count_price").alias("_prices"),
        )

    product = star["product"].select("product_id", "name", "category", "rating", "reviews")
    return {
        "report_products": marts.products_from(partials("report_products")),
        "report_customers": marts.customers_from(partials("report_customers"), star["customer"]),
        "report_time": marts.months_from(partials("report_time")),
        "report_stores": marts.stores_from(partials("report_stores"), star["store"]),
        "report_suppliers": marts.suppliers_from(
            partials("report_suppliers").drop("_priced").withColumnRenamed("_prices", "_priced"), star["supplier"]),
        "report_quality": marts.quality_from(partials("report_quality").join(product, "product_id")),
    }


def _matching(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda x, y: x & y, (a[k].eqNullSafe(b[k]) for k in keys))


def write_reports(star: dict[str, DataFrame], store: TableStore) -> None:
    """Write the six reports, their sums and the sales behind them, replacing earlier ones."""
    star = marts.star_aliases(star)
    store.write(SALES, star["fact"].select(*SALE_COLUMNS), sort_by=["sale_id"])
    sums = _sums(store.read(SALES).withColumn("sign", F.lit(1)), star)
    store.write_all({_sums_table(name): df for name, df in sums.items()})
    written = {name: store.read(_sums_table(name)) for name in sums}
    store.write_all(_report_rows(written, star), REPORT_SORT_KEYS)


def refresh_reports(delivery: DataFrame, star: dict[str, DataFrame], store: TableStore) -> bool:
    """Bring the stored reports up to date with delivered sales; tells whether anything changed.

    ``delivery`` holds one row per sale, with any NULLs but in ``sale_id``: a
    sale that is stored already is replaced, another is added. ``star`` gives
    the dimensions, which must be those that the reports were written with.
    """
    star = marts.star_aliases({"fact_sales": delivery, **star})
    new = delivery.select(*SALE_COLUMNS)
    old = store.read_keyed(SALES, ["sale_id"]).join(new.select("sale_id"), "sale_id", "left_semi")
    # Equal rows of both sides cancel out; what is left has changed.
    signed = new.withColumn("sign", F.lit(1)).unionByName(old.withColumn("sign", F.lit(-1)))
    changed = stored(signed.groupBy(*SALE_COLUMNS).agg(F.sum("sign").cast("int").alias("sign")).where("sign <> 0"))
    if changed.isEmpty():
        return False

    changes = {SALES: changed.where("sign = 1").drop("sign").withColumn(REMOVED, F.lit(False))}
    current = {}
    for report, delta in stored_all(_sums(changed, star)).items():
        keys = SUM_KEYS[report]
        before = store.read_keyed(_sums_table(report), keys)
        touched = before.join(delta, _matching(before, delta, keys), "left_semi")
        current[report] = _add_up(touched.unionByName(delta), keys)
    current = stored_all(current)
    changes |= {_sums_table(report): sums.withColumn(REMOVED, F.col("sales") == 0) for report, sums in current.items()}
    # Groups left without sales keep their keys, as rows that remove the stored ones.
    live, gone = (
        _report_rows({report: sums.where(condition) for report, sums in current.items()}, star)
        for condition in ("sales > 0", "sales = 0"))
    for report in REPORT_KEYS:
        changes[report] = live[report].withColumn(REMOVED, F.lit(False)).unionByName(gone[report].withColumn(REMOVED, F.lit(True)))
    store.write_changes(changes, parallelism=6)
    store.merge_changes({SALES: ["sale_id"], **{_sums_table(r): SUM_KEYS[r] for r in REPORT_KEYS}, **REPORT_KEYS},
                        {SALES: ["sale_id"], **REPORT_SORT_KEYS})
    return True


def read_report(store: TableStore, report: str) -> DataFrame:
    """The current rows of a stored report."""
    return store.read_keyed(report, REPORT_KEYS[report])
