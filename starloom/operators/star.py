"""Star-schema builders: five dimensions and the sales fact from staging rows.

Keys follow the export's own numbering:

* customer, seller and product dimensions are keyed by the record key of the
  record that describes them, ``file_id * 1000 + id``;
* the fact points at them through the record's ``sale_customer_id``,
  ``sale_seller_id`` and ``sale_product_id``, made global the same way;
* stores and suppliers are keyed by a CRC-32 checksum of their seven
  attributes, which the fact recomputes, so building the fact needs no join
  and no shuffle.

Each dimension is described as data (``Dimension``): a key rule and a
mapping of its columns to staging columns and typing rules; ``build_dimension``
turns any such description into a DataFrame. Dimensions keep one row per key. When several staging rows share a key
(repeated records, or files with more than 1,000 records whose keys run into
the next file's), the row with the smallest attribute tuple wins, so the result
does not depend on partitioning or on the order of the input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import (
    as_decimal,
    as_integer,
    checksum_key,
    parse_date,
    record_key,
    wide_key,
)

STORE_ATTRIBUTES = [
    "store_name", "store_location", "store_city", "store_state",
    "store_country", "store_phone", "store_email",
]
SUPPLIER_ATTRIBUTES = [
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
]


def staging_record_key(column: str = "id", stride: int = 1000) -> Column:
    """The global key of a staging value: ``file_id * stride + <column> as integer``."""
    return record_key(F.col("file_id"), as_integer(F.col(column), "bigint"), stride)


def store_key(wide: bool = False) -> Column:
    """The store key: CRC-32 of the seven attributes, or the 60-bit key with ``wide``."""
    return (wide_key if wide else checksum_key)(*STORE_ATTRIBUTES)


def supplier_key(wide: bool = False) -> Column:
    """The supplier key: CRC-32 of the seven attributes, or the 60-bit key with ``wide``."""
    return (wide_key if wide else checksum_key)(*SUPPLIER_ATTRIBUTES)


def dedup_by_key(df: DataFrame, key: str | list[str], few_values: bool = False) -> DataFrame:
    """One row per key: the smallest attribute tuple wins.

    ``min(struct(...))`` is a partial aggregate, so a key repeated on many rows
    collapses map-side before the shuffle. With ``few_values`` (entities whose
    list does not grow with the data, such as stores) exact repeats are first
    removed by a hash ``distinct``, which is cheaper than sorting every row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    if few_values:
        df = df.distinct()
    return df.groupBy(*keys).agg(F.min(F.struct(*others)).alias("_row")).select(*keys, "_row.*")


def project_rename(df: DataFrame, mapping: dict[str, Column | str]) -> DataFrame:
    """Select and rename: one output column per ``target: source`` entry, in order.

    A source is a column name or any column expression, such as a typing rule.
    """
    return df.select(
        *[(F.col(src) if isinstance(src, str) else src).alias(target) for target, src in mapping.items()]
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension described as data: its key rule and its column mapping.

    ``key`` builds the key column from staging columns; ``columns`` maps each
    dimension column to the staging column it copies, or to a typing rule
    applied to one. ``few_values`` marks entity lists that do not grow with
    the data (stores, suppliers), whose repeats are cheaper to drop first.
    """

    name: str
    key_name: str
    key: Callable[[int, bool], Column]
    columns: dict[str, Callable[[], Column] | str]
    few_values: bool = False

    def mapping(self, stride: int, wide: bool = False) -> dict[str, Column | str]:
        out: dict[str, Column | str] = {self.key_name: self.key(stride, wide)}
        for target, source in self.columns.items():
            out[target] = source if isinstance(source, str) else source()
        return out


def build_dimension(
    staging: DataFrame,
    dim: Dimension,
    stride: int = 1000,
    by_file: bool = False,
    wide_keys: bool = False,
) -> DataFrame:
    """One row per key (per file and key with ``by_file``); NULL keys are left out.

    ``wide_keys`` keys stores and suppliers by the 60-bit key instead of CRC-32.
    """
    mapping = dim.mapping(stride, wide_keys)
    if by_file:
        mapping = {"file_id": "file_id", **mapping}
    rows = project_rename(staging, mapping).where(F.col(dim.key_name).isNotNull())
    keys = ["file_id", dim.key_name] if by_file else [dim.key_name]
    return dedup_by_key(rows, keys, few_values=dim.few_values)


def _typed(rule: Callable[[Column], Column], column: str) -> Callable[[], Column]:
    return lambda: rule(F.col(column))


def _money(column: str) -> Callable[[], Column]:
    return lambda: as_decimal(F.col(column), 10, 2)


def _record(stride: int, _wide: bool) -> Column:
    return staging_record_key("id", stride)


CUSTOMER = Dimension(
    "dim_customer",
    "customer_id",
    _record,
    {
        "first_name": "customer_first_name",
        "last_name": "customer_last_name",
        "age": _typed(as_integer, "customer_age"),
        "email": "customer_email",
        "country": "customer_country",
        "postal_code": "customer_postal_code",
        "pet_type": "customer_pet_type",
        "pet_name": "customer_pet_name",
        "pet_breed": "customer_pet_breed",
    },
)

SELLER = Dimension(
    "dim_seller",
    "seller_id",
    _record,
    {
        "first_name": "seller_first_name",
        "last_name": "seller_last_name",
        "email": "seller_email",
        "country": "seller_country",
        "postal_code": "seller_postal_code",
    },
)

PRODUCT = Dimension(
    "dim_product",
    "product_id",
    _record,
    {
        "name": "product_name",
        "category": "product_category",
        "price": _money("product_price"),
        "quantity": _typed(as_integer, "product_quantity"),
        "pet_category": "pet_category",
        "weight": _money("product_weight"),
        "color": "product_color",
        "size": "product_size",
        "brand": "product_brand",
        "material": "product_material",
        "description": "product_description",
        "rating": lambda: as_decimal(F.col("product_rating"), 3, 1),
        "reviews": _typed(as_integer, "product_reviews"),
        "release_date": _typed(parse_date, "product_release_date"),
        "expiry_date": _typed(parse_date, "product_expiry_date"),
    },
)

STORE = Dimension(
    "dim_store",
    "store_id",
    lambda _stride, wide: store_key(wide),
    {c.removeprefix("store_"): c for c in STORE_ATTRIBUTES},
    few_values=True,
)

SUPPLIER = Dimension(
    "dim_supplier",
    "supplier_id",
    lambda _stride, wide: supplier_key(wide),
    {c.removeprefix("supplier_"): c for c in SUPPLIER_ATTRIBUTES},
    few_values=True,
)

DIMENSIONS = {d.name: d for d in (CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER)}


def dim_customer(staging: DataFrame, stride: int = 1000, by_file: bool = False) -> DataFrame:
    """Customer attributes per record key; age typed as integer."""
    return build_dimension(staging, CUSTOMER, stride, by_file)


def dim_seller(staging: DataFrame, stride: int = 1000, by_file: bool = False) -> DataFrame:
    """Seller attributes per record key."""
    return build_dimension(staging, SELLER, stride, by_file)


def dim_product(staging: DataFrame, stride: int = 1000, by_file: bool = False) -> DataFrame:
    """Typed product attributes per record key."""
    return build_dimension(staging, PRODUCT, stride, by_file)


def dim_store(staging: DataFrame, by_file: bool = False, wide_keys: bool = False) -> DataFrame:
    """Stores keyed by the checksum of their seven attributes."""
    return build_dimension(staging, STORE, by_file=by_file, wide_keys=wide_keys)


def dim_supplier(staging: DataFrame, by_file: bool = False, wide_keys: bool = False) -> DataFrame:
    """Suppliers keyed by the checksum of their seven attributes."""
    return build_dimension(staging, SUPPLIER, by_file=by_file, wide_keys=wide_keys)


def fact_sales(
    staging: DataFrame, stride: int = 1000, by_file: bool = False, wide_keys: bool = False
) -> DataFrame:
    """One typed sale per staging row, repeats kept; a single narrow projection.

    ``total_price`` is the exported total, never price times quantity. With
    ``by_file`` the row keeps the ``file_id`` of the export file it came from.
    """
    lead = ["file_id"] if by_file else []
    return staging.select(*lead, *(c.alias(name) for name, c in _fact(stride, wide_keys).items()))


def _fact(stride: int, wide_keys: bool) -> dict[str, Column]:
    return {
        "sale_id": staging_record_key("id", stride),
        "customer_id": staging_record_key("sale_customer_id", stride),
        "seller_id": staging_record_key("sale_seller_id", stride),
        "product_id": staging_record_key("sale_product_id", stride),
        "store_id": store_key(wide_keys),
        "supplier_id": supplier_key(wide_keys),
        "sale_date": parse_date("sale_date"),
        "quantity": as_integer("sale_quantity"),
        "total_price": as_decimal("sale_total_price", 10, 2),
    }


def star_rows(staging: DataFrame, wide_keys: bool = False, **more: Column) -> DataFrame:
    """All that the star takes from each staging row, typed once.

    The columns of the fact come first, then the attributes of each dimension as
    one struct named like it, so readers of a single dimension read only its
    columns. ``more`` adds columns of one's own over the staging columns.
    """
    attributes = [
        F.struct(*((F.col(source) if isinstance(source, str) else source()).alias(target) for target, source in d.columns.items())).alias(name)
        for name, d in DIMENSIONS.items()
    ]
    extra = [c.alias(name) for name, c in more.items()]
    fact = [c.alias(name) for name, c in _fact(1000, wide_keys).items()]
    return staging.select("file_id", "id", *fact, *attributes, *extra)


def star_from_rows(rows: DataFrame) -> dict[str, DataFrame]:
    """The five dimensions and the fact from ``star_rows``, in the order they must be written."""
    frames = {}
    for name, d in DIMENSIONS.items():
        key = d.key_name if d.few_values else "sale_id"
        entities = rows.select(F.col(key).alias(d.key_name), f"{name}.*").where(F.col(d.key_name).isNotNull())
        frames[name] = dedup_by_key(entities, d.key_name, few_values=d.few_values)
    return frames | {"fact_sales": rows.select(*_fact(1000, False))}


DIMENSION_KEYS = {name: d.key_name for name, d in DIMENSIONS.items()}

# Dimensions whose entity list does not grow with the data.
FIXED_DIMENSIONS = {name for name, d in DIMENSIONS.items() if d.few_values}

STAR_WRITE_ORDER = [*DIMENSIONS, "fact_sales"]

# The same order in waves: tables of one wave are independent and can be
# written side by side; every dimension comes before the fact.
STAR_WRITE_WAVES = [
    ["dim_customer", "dim_seller", "dim_product"],
    ["dim_store", "dim_supplier"],
    ["fact_sales"],
]


def build_star_frames(
    staging: DataFrame, by_file: bool = False, wide_keys: bool = False
) -> dict[str, DataFrame]:
    """The five dimensions and the fact, in the order they must be written.

    With ``by_file`` every row keeps its export file's ``file_id`` and
    dimensions hold one row per (file, key), for loading file by file. With
    ``wide_keys`` stores and suppliers get 60-bit keys, for entity lists large
    enough that CRC-32 would collide.
    """
    frames = {
        name: build_dimension(staging, d, by_file=by_file, wide_keys=wide_keys)
        for name, d in DIMENSIONS.items()
    }
    frames["fact_sales"] = fact_sales(staging, by_file=by_file, wide_keys=wide_keys)
    return frames
