"""The CSV landing folder where the shop's export files arrive.

Each export file has a header row naming the 50 export columns and may quote
fields that hold commas, doubled quotes or line breaks. Only top-level files
whose name ends in ``.csv`` (any letter case) are read, so backups such as
``… .csv.bak`` and notes next to them are ignored. Every value is read as
text; an empty field, quoted or not, reads as NULL. A file whose header is not
exactly the 50 export column names fails the read instead of being loaded
misaligned.

A multi-line CSV file cannot be split, so read parallelism comes from the
number of files: one task per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import loaded_file_number
from starloom.operators.staging import EXPORT_SCHEMA, STAGING_COLUMNS

# The file source forgets files older than this, counted back from the newest
# file seen, and would skip one that arrives late with an old time stamp.
KEEP_FILES = "36500d"

EXPORT_GLOB = "*.[cC][sS][vV]"

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "pathGlobFilter": EXPORT_GLOB,
    "encoding": "UTF-8",
}


def _with_file_id(rows: DataFrame) -> DataFrame:
    # The file name in _metadata is URL-encoded, but parentheses and digits survive.
    return rows.withColumn("file_id", loaded_file_number(F.col("_metadata.file_name"))).select(
        *STAGING_COLUMNS
    )


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows (file_id + 50 text columns) of every export file in ``folder``."""
    rows = spark.read.schema(EXPORT_SCHEMA).options(**CSV_READ_OPTIONS).csv(folder)
    return _with_file_id(rows)


def exact_header_session(spark: SparkSession) -> SparkSession:
    """A session in which a header that differs in letter case only is an error too."""
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def stream_landing(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The same rows as an unbounded stream over files arriving in ``folder``."""
    reader = exact_header_session(spark).readStream.schema(EXPORT_SCHEMA).options(**CSV_READ_OPTIONS).option("maxFileAge", KEEP_FILES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return _with_file_id(reader.csv(folder))
