"""Staging: the exported records as the warehouse first holds them.

A staging row is one exported record: ``file_id`` (the number in its file
name) followed by the 50 export columns, every value still text. Rows come
either from the CSV landing folder (``starloom.sources.landing``) or from a
table of records that still carries each record's ``source_file`` name; in the
second case only names ending in ``.csv`` count, so backups such as
``… .csv.bak`` are never loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import is_export_file, loaded_file_number

# The 50 columns of one exported sale record, in export order.
EXPORT_COLUMNS = [
    "id",
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name", "seller_last_name", "seller_email", "seller_country",
    "seller_postal_code",
    "product_name", "product_category", "product_price", "product_quantity",
    "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id", "sale_quantity",
    "sale_total_price",
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
    "pet_category", "product_weight", "product_color", "product_size", "product_brand",
    "product_material", "product_description", "product_rating", "product_reviews",
    "product_release_date", "product_expiry_date",
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
]

STAGING_COLUMNS = ["file_id", *EXPORT_COLUMNS]

EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS])

STAGING_SCHEMA = T.StructType(
    [T.StructField("file_id", T.IntegerType(), True), *EXPORT_SCHEMA.fields]
)


def staging_from_records(records: DataFrame, keep_source: bool = False) -> DataFrame:
    """Staging rows from records tagged with their ``source_file`` name.

    Keeps records of files whose name ends in ``.csv`` in any case and adds
    ``file_id``. With ``keep_source`` the file name stays as the first column,
    for reports that point back at the delivered file.
    """
    rows = records.where(is_export_file(F.col("source_file"))).withColumn(
        "file_id", loaded_file_number(F.col("source_file"))
    )
    lead = ["source_file"] if keep_source else []
    return rows.select(*lead, *STAGING_COLUMNS)
