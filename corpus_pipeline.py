"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept; all but the last return rows with
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bitext.llm import content_sort, mixing, order_minhash, packing, quality_rules
from bitext.llm.jobs import MIX_WEIGHTS, default_tokenizer
from bitext.llm.tables import documents, saved


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that the quality rules find bad."""
    return quality_rules.keep_good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return content_sort.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each class of near copies."""
    return order_minhash.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out each source to its target weight."""
    return mixing.mix_documents(docs, MIX_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each saved before the next."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
