"""Exact copies by sorting contents.

Texts are normalised by deleting white space and range-partitioned by their
content with splitters that Spark samples; each partition is sorted on disk
where needed, which places equal texts next to each other, and neighbours
are compared in full.  Every text crosses the network once.

A text with very many copies would fill one partition.  Such texts are
counted first by digest, with partial counts before the shuffle; their rows
are then spread over several slices of the sort.  At most ``MOST_HOT`` texts
can each hold more than one part in ``MOST_HOT`` of all rows, which bounds
the table of hot texts that is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bitext.llm.tables import SPACE, full_text

MOST_HOT = 10_000
SLICE_ROWS = 1_000
LEAD = 32


def normalised(text: Column) -> Column:
    return F.regexp_replace(full_text(text), SPACE, "")


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", carry_text: bool = False) -> DataFrame:
    """One row per document: ``row`` (the document; without its text unless
    ``carry_text``), ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the one with most code points before normalising stays,
    then the smallest id, null last; of fully repeated rows one stays.  Null and
    empty texts are equal to each other."""
    body, key = F.col(text), F.col(doc_id)
    digest = F.unhex(F.sha2(normalised(body), 256)).alias("digest")
    longest = -F.char_length(full_text(body)).cast("long")
    slice_rows = max(SLICE_ROWS, docs.count() // MOST_HOT)
    order = F.struct(longest.alias("length"), key.isNull().alias("no_id"), key.alias("id"))
    hot = (docs.select(digest, order.alias("order")).groupBy("digest").agg(F.count("*").alias("copies"), F.min("order").alias("best"))
           .where(F.col("copies") > slice_rows))

    columns = [F.col(f"`{c}`") for c in docs.columns if carry_text or c != text]
    rows = docs.select(F.struct(*columns).alias("row"), key.alias("id"), longest.alias("length"),
                       normalised(body).alias("content"), digest)

    def slice_of(row_id: Column) -> Column:
        return F.pmod(F.xxhash64(row_id), F.ceil(F.col("copies") / slice_rows))

    rows = rows.join(F.broadcast(hot), "digest", "left").withColumn("slice", F.coalesce(slice_of(F.col("id")), F.lit(0)))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Splitters are sampled on the driver, so they hold the beginning of a text
    # and its digest instead of all of it.
    lead = rows.withColumn("lead", F.left("content", F.lit(LEAD)))
    placed = lead.repartitionByRange(parts, "lead", "digest", "slice")

    equal = Window.partitionBy("lead", "digest", "content", "slice")
    first = equal.orderBy("length", F.col("id").asc_nulls_last())
    found = placed.select(
        "row", "digest", "copies", "best", "slice",
        F.row_number().over(first).alias("place"),
        F.first("id").over(first).alias("first_id"),
        F.count("*").over(equal).alias("here"))
    is_hot = F.col("copies").isNotNull()
    return found.select(
        "row",
        F.when(is_hot, F.col("best.id")).otherwise(F.col("first_id")).alias("keep_id"),
        F.coalesce("copies", "here").alias("group_size"),
        ((F.col("place") == 1) & (~is_hot | (F.col("slice") == slice_of(F.col("best.id"))))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, columns unchanged, without exact copies."""
    return mark_copies(docs, doc_id, text, carry_text=True).where("kept").select("row.*")
