"""Integrity checks.

Parquet enforces no primary key, reference or length, so each constraint the
warehouse declares becomes a job that returns its violations; an empty result
means the constraint holds. Checks on staging rows predict what loading the
star would break; checks on a stored star verify it after the fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import (
    as_decimal,
    as_integer,
    file_number,
    is_export_file,
    normal_form,
    parse_date,
)
from starloom.operators.staging import STAGING_COLUMNS
from starloom.operators.star import (
    STORE_ATTRIBUTES,
    SUPPLIER_ATTRIBUTES,
    fact_sales,
    staging_record_key,
    store_key,
    supplier_key,
)
from starloom.sources.catalog import Catalog
from starloom.sources.tables import stored


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _origin(staging: DataFrame) -> str:
    """The column naming where a staging row came from: its file name, else its number."""
    return "source_file" if "source_file" in staging.columns else "file_id"


def unmatched(refs: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``refs`` whose values in the columns of ``keys`` do not occur there.

    Only the distinct referenced keys meet ``keys`` in the anti-join, so a key
    that a large share of the rows carries collapses map-side before any
    shuffle. The missing keys, normally none or few, are stored and then joined
    back to the rows, which are not shuffled as long as the keys are few.
    """
    missing = stored(refs.select(*keys.columns).distinct().join(keys, keys.columns, "left_anti"))
    return refs.join(missing, keys.columns, "left_semi")


# Staging-side checks ---------------------------------------------------------------------


def primary_key_violations(staging: DataFrame) -> DataFrame:
    """Keys that would break the star's primary keys.

    ``fact_sales``: record keys carried by two or more staging rows, and the
    NULL key if any row has one (row_count = rows carrying it). ``dim_store``,
    ``dim_supplier``: checksum keys shared by two or more distinct seven-value
    tuples (row_count = number of tuples), including NULL against ``''``.
    """
    return _primary_keys(
        staging.select(staging_record_key("id").alias("key_value")),
        dim_store=staging.select(store_key().alias("key_value"), *STORE_ATTRIBUTES),
        dim_supplier=staging.select(supplier_key().alias("key_value"), *SUPPLIER_ATTRIBUTES),
    )


def primary_key_violations_in_rows(rows: DataFrame) -> DataFrame:
    """The same for the typed rows of ``star_rows``."""
    return _primary_keys(
        rows.select(F.col("sale_id").alias("key_value")),
        dim_store=rows.select(F.col("store_id").alias("key_value"), "dim_store.*"),
        dim_supplier=rows.select(F.col("supplier_id").alias("key_value"), "dim_supplier.*"),
    )


def _primary_keys(sales: DataFrame, **entities: DataFrame) -> DataFrame:
    sale_keys = (
        sales.groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("key_value").isNull() | (F.col("row_count") > 1))
        .select(F.lit("fact_sales").alias("table_name"), "key_value", "row_count")
    )

    def collisions(table: str) -> DataFrame:
        return (
            entities[table]
            .distinct()
            .groupBy("key_value")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .select(F.lit(table).alias("table_name"), "key_value", "row_count")
        )

    return _union([sale_keys, *map(collisions, entities)])


REFERENCE_COLUMNS = ["customer_id", "seller_id", "product_id"]


def foreign_key_violations(staging: DataFrame) -> DataFrame:
    """Sales whose customer, seller or product reference names no record.

    A reference is ``file_id * 1000 + sale_*_id``; it is valid when some staging
    row has that record key. NULL references are allowed. The distinct
    references of all three columns are checked against the record keys in one
    anti-join (see ``unmatched``).
    """
    return foreign_key_violations_in_rows(fact_sales(staging))


def foreign_key_violations_in_rows(sales: DataFrame) -> DataFrame:
    """The same for rows with the typed columns of the fact."""
    refs = sales.select(
        "sale_id",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column_name"),
                        F.col(name).alias("key_value"),
                    )
                    for name in REFERENCE_COLUMNS
                ]
            )
        ),
    ).where(F.col("key_value").isNotNull())
    keys = sales.select(F.col("sale_id").alias("key_value")).where(
        F.col("key_value").isNotNull()
    )
    return unmatched(refs, keys).select("sale_id", "column_name", "key_value")


def column_length_violations(staging: DataFrame, table_columns: DataFrame) -> DataFrame:
    """Staging values longer than the declared VARCHAR length they load into.

    The rules come from the catalog; every staging row is checked against all
    of them in one narrow pass (no shuffle). Length counts Unicode characters.
    """
    origin = _origin(staging)
    found = staging.select(origin, "id", F.explode(length_violations(staging.columns, table_columns)).alias("v"))
    return found.select(origin, "id", "v.*")


def length_violations(columns: list[str], table_columns: DataFrame) -> Column:
    """The values of a staging row that are too long, as an array, for the staging ``columns`` there are."""
    rules = Catalog.from_frame(table_columns).length_rules()
    present = set(columns)
    rules = [r for r in rules if r.source_column in present]
    none = F.array().cast("array<struct<table_name:string,column_name:string,length:int,max_length:int>>")
    if not rules:
        return none
    checks = [
        F.when(
            F.length(F.col(r.source_column)) > r.max_length,
            F.struct(
                F.lit(r.table_name).alias("table_name"),
                F.lit(r.column_name).alias("column_name"),
                F.length(F.col(r.source_column)).cast("int").alias("length"),
                F.lit(r.max_length).cast("int").alias("max_length"),
            ),
        )
        for r in rules
    ]
    # Nearly all rows keep to every length, and need no array of findings to tell.
    any_too_long = reduce(lambda a, b: a | b, (F.length(F.col(r.source_column)) > r.max_length for r in rules))
    return F.when(any_too_long, F.filter(F.array(*checks), lambda v: v.isNotNull())).otherwise(none)


def _record_number(c: Column) -> Column:
    return as_integer(c, "bigint")


# Staging column -> the typing rule it loads with.
TYPED_COLUMNS = {
    "id": _record_number,
    "customer_age": as_integer,
    "product_quantity": as_integer,
    "product_reviews": as_integer,
    "sale_customer_id": _record_number,
    "sale_seller_id": _record_number,
    "sale_product_id": _record_number,
    "sale_quantity": as_integer,
    "product_price": lambda c: as_decimal(c, 10, 2),
    "product_weight": lambda c: as_decimal(c, 10, 2),
    "sale_total_price": lambda c: as_decimal(c, 10, 2),
    "product_rating": lambda c: as_decimal(c, 3, 1),
    "sale_date": parse_date,
    "product_release_date": parse_date,
    "product_expiry_date": parse_date,
}


def typed_rows(staging: DataFrame) -> DataFrame:
    """Staging rows with every typed column typed; values that fail are NULL."""
    return staging.withColumns({c: rule(F.col(c)) for c, rule in TYPED_COLUMNS.items()})


def cast_failures(staging: DataFrame) -> DataFrame:
    """Values present in staging that their typing rule turns into NULL.

    One row per (staging row, typed column) that fails: source_file (or
    file_id for rows loaded without their file name), id, column_name, value as
    given. A narrow pass with no shuffle.
    """
    failures = F.filter(
        F.array(
            *[
                F.when(
                    F.col(c).isNotNull() & rule(F.col(c)).isNull(),
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")),
                )
                for c, rule in TYPED_COLUMNS.items()
            ]
        ),
        lambda v: v.isNotNull(),
    )
    origin = _origin(staging)
    return staging.select(origin, "id", F.explode(failures).alias("f")).select(
        origin, "id", "f.column_name", "f.value"
    )


def duplicate_records(staging: DataFrame) -> DataFrame:
    """Staging rows delivered more than once, equal in all 51 values.

    Two passes keep the shuffle small: first only a 64-bit hash of each row is
    counted, then the rows whose hash repeats are grouped on their full values,
    so hash collisions cannot merge different rows. The repeated hashes are
    stored first, so the planner knows their size: few are broadcast and the
    rows stay in place, many are joined by a shuffle.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in STAGING_COLUMNS]).alias("_h")
    repeated = (
        staging.select(row_hash)
        .groupBy("_h")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("_h")
    )
    candidates = staging.select("*", row_hash).join(stored(repeated), "_h", "left_semi")
    return (
        candidates.groupBy(*STAGING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("source_file").alias("source_file"))
        .where(F.col("copies") > 1)
        .select("source_file", "id", "copies")
    )


def entity_variants(staging: DataFrame, key, attributes: list[str], name_column: str) -> DataFrame:
    """Entities recorded under several checksum keys only through case or spacing.

    Rows are first reduced to distinct (key, normal form) pairs with their
    row counts, so an entity on a large share of the rows collapses map-side;
    the second grouping then sees one row per raw variant, and the id list it
    collects holds only the distinct variant keys of one entity.
    """
    keyed = staging.select(
        key.alias("_key"), *[normal_form(F.col(c)).alias(c) for c in attributes]
    )
    per_key = keyed.groupBy("_key", *attributes).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_key.groupBy(*attributes)
        .agg(
            F.count(F.lit(1)).alias("variant_count"),
            F.sort_array(F.collect_list("_key")).alias("_ids"),
            F.sum("_n").alias("sale_count"),
        )
        .where(F.col("variant_count") >= 2)
        .select(
            F.col(name_column),
            "variant_count",
            F.col("_ids").cast("array<bigint>"),
            F.col("sale_count").cast("bigint").alias("sale_count"),
        )
    )


def store_variants(staging: DataFrame) -> DataFrame:
    """Stores under several keys only through case or spacing differences."""
    return entity_variants(staging, store_key(), STORE_ATTRIBUTES, "store_name").withColumnRenamed(
        "_ids", "store_ids"
    )


def supplier_variants(staging: DataFrame) -> DataFrame:
    """Suppliers under several keys only through case or spacing differences."""
    return entity_variants(
        staging, supplier_key(), SUPPLIER_ATTRIBUTES, "supplier_name"
    ).withColumnRenamed("_ids", "supplier_ids")


def customer_variants(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """People recorded under several customer ids.

    Customers are grouped by the normal form of first name, last name and
    email. A group with two or more ids gives one row: the normal forms, the
    number of ids, the smallest and largest id, and the sales carrying any of
    them. Only counts and bounds are aggregated, never id lists, so the
    guest-checkout customer under a tenth of all ids is one cheap group; sales
    are counted per id before the join.
    """
    people = customer.select(
        "customer_id",
        normal_form(F.col("first_name")).alias("first_name"),
        normal_form(F.col("last_name")).alias("last_name"),
        normal_form(F.col("email")).alias("email"),
    )
    sales = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_sales"))
    )
    return (
        people.join(sales, "customer_id", "left")
        .groupBy("first_name", "last_name", "email")
        .agg(
            F.count(F.lit(1)).alias("variant_count"),
            F.min("customer_id").alias("min_customer_id"),
            F.max("customer_id").alias("max_customer_id"),
            F.coalesce(F.sum("_sales"), F.lit(0)).cast("bigint").alias("sale_count"),
        )
        .where(F.col("variant_count") >= 2)
    )


def landing_file_audit(records: DataFrame) -> DataFrame:
    """Per delivered file: accepted or not, file number, record count, id range.

    ``shared_number`` flags files whose number another accepted file also
    carries: their record keys collide. The window runs over one row per file.
    """
    ids = as_integer(F.col("id"), "bigint")
    per_file = records.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.min(ids).alias("min_id"),
        F.max(ids).alias("max_id"),
    )
    tagged = per_file.select(
        "source_file",
        is_export_file(F.col("source_file")).alias("accepted"),
        file_number(F.col("source_file")).alias("file_id"),
        "record_count",
        "min_id",
        "max_id",
    )
    accepted_here = F.when(F.col("accepted"), 1).otherwise(0)
    same_number = F.sum(accepted_here).over(Window.partitionBy("file_id"))
    return tagged.select(
        "source_file",
        "accepted",
        "file_id",
        "record_count",
        "min_id",
        "max_id",
        ((same_number - accepted_here) > 0).alias("shared_number"),
    )


# Star-side checks -------------------------------------------------------------------------

# Fact column -> (dimension table, dimension key), under both namings of the star.
STAR_REFERENCES = {
    "customer_id": ("customer", "customer_id"),
    "seller_id": ("seller", "seller_id"),
    "product_id": ("product", "product_id"),
    "store_id": ("store", "store_id"),
    "supplier_id": ("supplier", "supplier_id"),
}


def _dimension(star: dict[str, DataFrame], role: str) -> DataFrame:
    for name in (f"dim_{role}", f"star_{role}"):
        if name in star:
            return star[name]
    raise KeyError(f"star has no {role} dimension")


def _fact(star: dict[str, DataFrame]) -> DataFrame:
    for name in ("fact_sales", "star_sale"):
        if name in star:
            return star[name]
    raise KeyError("star has no fact table")


def star_reference_violations(star: dict[str, DataFrame]) -> DataFrame:
    """Sales whose non-NULL key has no row in its dimension.

    The five references of a sale are checked together (see ``unmatched``), so
    the fact is read twice: for its distinct references, and for the sales that
    carry a missing one.
    """
    refs = _fact(star).select(
        "sale_id",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(column).alias("column_name"), F.col(column).alias("key_value"))
                    for column in STAR_REFERENCES
                ]
            )
        ),
    ).where(F.col("key_value").isNotNull())
    keys = _union(
        [
            _dimension(star, role).select(F.lit(column).alias("column_name"), F.col(key).alias("key_value"))
            for column, (role, key) in STAR_REFERENCES.items()
        ]
    )
    return unmatched(refs, keys).select("sale_id", "column_name", "key_value")


# Star table -> its primary key, under both namings of the star.
STAR_KEYS = {
    "fact_sales": "sale_id", "star_sale": "sale_id",
    "dim_customer": "customer_id", "star_customer": "customer_id",
    "dim_seller": "seller_id", "star_seller": "seller_id",
    "dim_product": "product_id", "star_product": "product_id",
    "dim_store": "store_id", "star_store": "store_id",
    "dim_supplier": "supplier_id", "star_supplier": "supplier_id",
}


def star_key_violations(star: dict[str, DataFrame]) -> DataFrame:
    """Primary keys of a stored star that repeat or are NULL.

    One row per table and key value carried by two or more rows, plus one row
    with a NULL key when any row lacks its key; row_count is the number of rows
    carrying it. Counting is a partial aggregate, so a hot key costs no more
    than any other.
    """
    found = []
    for name, df in star.items():
        key = STAR_KEYS[name]
        found.append(
            df.groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("key_value").isNull() | (F.col("row_count") > 1))
            .select(F.lit(name).alias("table_name"), "key_value", "row_count")
        )
    return _union(found)


def mart_null_counts(reports: dict[str, DataFrame], table_columns: DataFrame) -> DataFrame:
    """NULLs in report columns the report schemas declare non-nullable.

    One aggregation per report counts the NULLs of all its declared columns at
    once; only columns with at least one NULL are returned.
    """
    catalog = Catalog.from_frame(table_columns)
    counted = []
    for name, report in reports.items():
        columns = [c for c in catalog.non_nullable(name) if c in report.columns]
        if not columns:
            continue
        counts = report.agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
        )
        counted.append(
            counts.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(name).alias("table_name"),
                                F.lit(c).alias("column_name"),
                                F.col(c).cast("bigint").alias("null_count"),
                            )
                            for c in columns
                        ]
                    )
                )
            )
        )
    return _union(counted).where(F.col("null_count") > 0)
