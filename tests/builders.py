"""Small hand-made staging and star tables for tests (all values invented)."""

from __future__ import annotations

import datetime
from decimal import Decimal

from starloom.operators.staging import EXPORT_COLUMNS, STAGING_SCHEMA

FACT_SCHEMA = (
    "sale_id bigint, customer_id bigint, seller_id bigint, product_id bigint, store_id bigint, "
    "supplier_id bigint, sale_date date, quantity int, total_price decimal(10,2)"
)
PRODUCT_SCHEMA = (
    "product_id bigint, name string, category string, price decimal(10,2), quantity int, "
    "pet_category string, weight decimal(10,2), color string, size string, brand string, "
    "material string, description string, rating decimal(3,1), reviews int, release_date date, "
    "expiry_date date"
)
CUSTOMER_SCHEMA = (
    "customer_id bigint, first_name string, last_name string, age int, email string, "
    "country string, postal_code string, pet_type string, pet_name string, pet_breed string"
)
STORE_SCHEMA = (
    "store_id bigint, name string, location string, city string, state string, country string, "
    "phone string, email string"
)
SUPPLIER_SCHEMA = (
    "supplier_id bigint, name string, contact string, email string, phone string, "
    "address string, city string, country string"
)


def staging_rows(spark, rows: list[dict]):
    """Staging rows from dicts; unspecified columns are NULL, file_id defaults to 1."""
    full = [
        tuple([r.get("file_id", 1)] + [r.get(c) for c in EXPORT_COLUMNS]) for r in rows
    ]
    return spark.createDataFrame(full, STAGING_SCHEMA)


def sale(sale_id, customer=None, product=None, store=None, supplier=None, date=None, qty=1,
         total="10.00", seller=None):
    return (
        sale_id, customer, seller, product, store, supplier,
        datetime.date.fromisoformat(date) if date else None,
        qty, Decimal(total) if total is not None else None,
    )


def product(pid, name="Rope", category="Toys", price="10.00", rating="4.0", reviews=5):
    return (
        pid, name, category, Decimal(price) if price is not None else None, 3, "dog", None,
        None, None, None, None, None, Decimal(rating) if rating is not None else None, reviews,
        None, None,
    )
