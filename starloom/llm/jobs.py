"""The text operators applied to a folder of tables.

Each job takes a ``SparkSession`` and the folder holding ``documents``,
``labels``, ``benchmark`` and ``pages`` (one ``<name>.parquet`` each). Tokenizer
files lie in the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    byte_bpe, decontamination, exact_dedup, fill_middle, language_id, licences, ngram_join, ranked_search, sharding, suffix_model, token_counts, toxicity, url_rules,
)
from starloom.sources.tables import read_table

# Texts with more tokens than this do not fit the model's context.
TOKEN_LIMIT = 512

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
SHARDS = 8


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    counts = token_counts.token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages the URL rules allow."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, now and with one more shard."""
    placed = sharding.shard_documents(
        read_table(spark, tables_dir, "documents"), sharding.site(SHARDS), sharding.site(SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    documents = read_table(spark, tables_dir, "documents")
    return byte_bpe.round_trips(documents, tokenizer_file("byte_bpe_50k.tiktoken")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copy that stays of every group of equal documents."""
    return exact_dedup.exact_copies(read_table(spark, tables_dir, "documents"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return ngram_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    return toxicity.score_documents(documents, toxicity.learn(documents, read_table(spark, tables_dir, "labels")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from documents with a known one."""
    documents = read_table(spark, tables_dir, "documents")
    return language_id.identify_languages(documents, language_id.learn(documents))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages that occur in documents."""
    return decontamination.benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in documents."""
    documents = read_table(spark, tables_dir, "documents")
    return licences.licence_notices(documents, licences.learn(documents))


def document_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's fill-in-the-middle text and of the text restored from it."""
    made = fill_middle.fill_in_middle(read_table(spark, tables_dir, "documents"), restore=True)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), top=20)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is, by a model of six documents in seven; the others are held out."""
    documents = read_table(spark, tables_dir, "documents")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7))
    held_out = F.coalesce(fold == 2, F.lit(False))
    model = suffix_model.learn(documents.where(~held_out))
    return suffix_model.score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
