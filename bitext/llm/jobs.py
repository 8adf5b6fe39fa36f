"""The operators applied to whole tables: each job takes a session and the
folder that holds the tables, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.llm import content_sort, language_centroids, licenses, line_alignment, mixing, order_minhash, packing, quality_rules, sharding, toxicity, warc_zip
from bitext.llm.tables import documents, fold, full_text
from bitext.session import new_run_dir


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict of every document, with the counts behind it."""
    judged = quality_rules.judge_documents(documents(spark, folder).select("doc_id", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("row.doc_id", *[f"m.{c}" for c in counts], "base_failed", "kept", "quality")


def find_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the exact copy that stays in its place."""
    marked = content_sort.mark_copies(documents(spark, folder).select("doc_id", "text"))
    return marked.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


#: Weights that sources take in turn.
MIX_WEIGHTS = (5, 2, 1)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix at target weights takes from every document."""
    return mixing.mix_sizes(documents(spark, folder), MIX_WEIGHTS)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack_documents(documents(spark, folder), default_tokenizer())


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    return licenses.scan_licenses(documents(spark, folder))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out fold."""
    docs = documents(spark, folder)
    model = language_centroids.fit_centroids(docs.where(fold(F.col("doc_id")) != 0))
    found = language_centroids.identify(docs, model)
    return found.withColumn("held_out", fold(F.col("doc_id")) == 0)


def score_toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fold."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold(F.col("doc_id")) != 0)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.withColumn("held_out", fold(F.col("doc_id")) == 0)


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies of every document."""
    return order_minhash.near_copies(documents(spark, folder)).select("doc_id", "class_id", "kept")


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    left = line_alignment.drop_repeated_passages(documents(spark, folder).select("doc_id", "text"))
    return left.select("row.doc_id", "text", "removed", F.size("removed").alias("n_removed"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as packages, and list the records as read back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return warc_zip.read_packages(warc_zip.write_packages(pages, new_run_dir(spark, "archives")))


#: Shards that documents are dealt to.
SHARDS = 8


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    topology, text = sharding.even_topology(SHARDS), full_text(F.col("text"))
    docs = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        sharding.shard_of(F.col("doc_id"), sharding.with_new_region(topology)).alias("grown_shard"))
    dealt = sharding.deal_documents(docs, topology)
    return dealt.select("row.doc_id", "row.size", "row.text_crc32", F.lit("key").alias("law"), "shard", "slot", "row.grown_shard")
