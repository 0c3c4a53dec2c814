"""A text corpus from raw documents to token ids, in five stages.

Each stage takes ``(spark, documents, tables_dir)`` and returns the documents it
keeps, with all their columns; the last returns their token ids. ``run`` applies
the stages in order and writes the result of each one as Parquet, so a stage
starts from a stored table and never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm import byte_bpe, decontamination, exact_dedup, ngram_join, toxicity
from starloom.llm.jobs import tokenizer_file
from starloom.llm.storage import materialise, without_ids
from starloom.sources.tables import read_table


# Names a row within one stage. Ids can be missing, repeat, or stand for several texts.
ROW = "stage_row"


def _numbered(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents with a unique number per row, and their texts by that number.

    A row is numbered by its file and its place there, so the number stays the
    same whenever the table is read and no text is written for it. Documents
    that come from no table are stored first.
    """
    if not documents.inputFiles():
        documents = materialise(documents)
    place = documents.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    # One row per file of the table.
    number = (F.row_number().over(Window.orderBy("_file")) - 1).cast("long")
    files = materialise(place.select("_file").distinct().withColumn("_number", number))
    row = F.shiftleft("_number", 40) + F.col("_index")
    rows = place.join(files, "_file").withColumn(ROW, row).drop("_file", "_index", "_number")
    return rows, rows.select(F.col(ROW).alias("doc_id"), "text")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    return without_ids(rows, materialise(dropped.select(ROW).distinct()), ROW).drop(ROW)


def _one_of_each(rows: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with only the first one, by ``order``, of each group.

    ``groups`` has a row's number and ``leader``, the number of the row that
    stands for its group. Leaders and rows in no group may be left out.
    """
    others = materialise(groups.where(F.col(ROW) != F.col("leader")).select(ROW, "leader"))
    members = materialise(others.union(others.select("leader", "leader").distinct()).join(rows.select(ROW, "doc_id"), ROW))
    kept = members.groupBy("leader").agg(F.min(F.struct(*order, F.col(ROW))).alias("first")).select(f"first.{ROW}")
    return _without(rows, members.join(kept, ROW, "left_anti"))


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not predicted toxic."""
    model = toxicity.learn(documents, read_table(spark, tables_dir, "labels"))
    rows, texts = _numbered(documents)
    return _without(rows, toxicity.score_documents(texts, model).where("predicted = 1").withColumnRenamed("doc_id", ROW))


def drop_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of equal texts, the one with the largest id; rows without an id give way."""
    rows, texts = _numbered(documents)
    groups = exact_dedup.exact_copies(texts).select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("leader"))
    return _one_of_each(rows, groups, F.col("doc_id").isNull(), F.bitwise_not("doc_id"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id; rows without an id give way."""
    rows, texts = _numbered(documents)
    groups = ngram_join.near_duplicates(texts).select(F.col("doc_id").alias(ROW), F.col("component_id").alias("leader"))
    return _one_of_each(rows, groups, F.col("doc_id").isNull(), F.col("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    rows, texts = _numbered(documents)
    leaks = decontamination.benchmark_leaks(texts, read_table(spark, tables_dir, "benchmark"))
    return _without(rows, leaks.withColumnRenamed("doc_id", ROW))


def encode(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, packed as in ``byte_bpe.encode_documents``."""
    return byte_bpe.encode_documents(documents, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of all documents that the stages keep."""
    documents = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        documents = materialise(stage(spark, documents, tables_dir))
    return documents
