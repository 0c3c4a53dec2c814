"""Rebuild a star so that every customer, seller, product, store and supplier appears once.

Customers and sellers are one when their emails are; products, stores and suppliers
when their describing texts are equal up to letter case and spacing. Consolidating a
consolidated star changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import email_key
from starloom.operators.entities import entity_ids, same_texts, settled
from starloom.sources.store import TableStore

FACT = "star_sale"
ID_COLUMNS = {
    "star_customer": "customer_id", "star_seller": "seller_id", "star_product": "product_id",
    "star_store": "store_id", "star_supplier": "supplier_id",
}
PRODUCT_TEXTS = ("name", "category", "pet_category", "color", "size", "brand", "material")
# Their ids are computed from their texts, so the row with the entity's id stays as it is.
KEPT_WHOLE = ("star_store", "star_supplier")


def id_map(table: str) -> str:
    """The name of the table that gives every old id of ``table`` its entity's id."""
    return f"{table}_entity_ids"


def _key(table: str, rows: DataFrame) -> Column:
    if table in ("star_customer", "star_seller"):
        return email_key("email")
    if table == "star_product":
        return same_texts(*PRODUCT_TEXTS)
    return same_texts(*(c for c in rows.columns if c != ID_COLUMNS[table]))


def _merged(table: str, rows: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per entity, with the columns of ``rows``."""
    column = ID_COLUMNS[table]
    if table in KEPT_WHOLE:
        return rows.join(ids.where(F.col(column) == F.col("entity_id")), column, "left_semi").select(*rows.columns)
    if "email" in rows.columns:
        rows = rows.withColumn("email", email_key("email"))
    return settled(rows, column, _key(table, rows)).withColumnRenamed("entity_id", column).select(*rows.columns)


def consolidate_star(star: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Write the maps of ids, then the merged dimensions and the fact; return the fact as written.

    References that are NULL or have no dimension row stay as they are. The dimensions
    and the fact become current in one commit, so no reader sees one without the other.
    """
    store.write_all({
        id_map(table): entity_ids(star[table], column, _key(table, star[table])) for table, column in ID_COLUMNS.items()})
    maps = {table: store.read(id_map(table)) for table in ID_COLUMNS}
    fact = star[FACT]
    for table, column in ID_COLUMNS.items():
        # Most ids are their entity's already; only the others are looked up.
        moved = maps[table].where(F.col(column) != F.col("entity_id"))
        fact = fact.join(moved, column, "left").withColumn(column, F.coalesce("entity_id", column)).drop("entity_id")
    store.write_all({
        **{table: _merged(table, star[table], maps[table]) for table in ID_COLUMNS}, FACT: fact.select(*star[FACT].columns)})
    return store.read(FACT)
