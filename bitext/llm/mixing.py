"""Mixing sources to target weights.

Targets come from water-filling: every source gets its share of the total by
weight, sources that would need more than ``most_epochs`` passes are held at
that many, and what they cannot take is shared out again by weight until no
source is above its limit.

A target of 2.4 passes means two whole passes over the source and the first
0.4 of a seeded shuffle of it.  The shuffle is an order by hash, and the
document where it stops is found by summing sizes per range of hashes and then
inside one range, so no source is ever sorted or gathered as a whole.  At that
document the mix takes only the words still missing; all others are taken
whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bitext.llm.tables import WORD, full_text, saved, word_count

#: Hash ranges per source, as bits of the hash.
RANGE_BITS = 12


def water_fill(sizes: Sequence[int], weights: Sequence[float], total: float, most_epochs: float) -> list[float]:
    """Target size per source; sums to ``total`` unless every source is full."""
    limits = [most_epochs * s for s in sizes]
    targets = [0.0] * len(sizes)
    free = set(range(len(sizes)))
    left = total
    while free:
        weight = sum(weights[i] for i in free)
        share = {i: left * weights[i] / weight for i in free}
        over = {i for i in free if share[i] > limits[i]}
        for i in over or free:
            targets[i] = min(share[i], limits[i])
        if not over:
            break
        left -= sum(limits[i] for i in over)
        free -= over
    return targets


def _sized(docs: DataFrame, seed: int, doc_id: str, text: str, source: str) -> list[Column]:
    """A document's source, size in words, and place in the shuffle."""
    place = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    return [F.col(source).alias("source"), word_count(F.col(text)).alias("size"), place.alias("place")]


def _running(order: str) -> Column:
    before = Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("size").over(before), F.lit(0))


def plan_mix(sized: DataFrame, weights: Sequence[float], most_epochs: float = 3) -> DataFrame:
    """One row per source: ``from_source, source_size, target`` in words,
    ``whole`` passes, and the place ``stop`` where the last pass ends, at a
    document of which it takes ``rest`` words.

    ``sized`` has columns ``source, size, place``.  Sources take ``weights`` in turn
    by code point, null last, and share the size of the whole table.  A mix sets
    a weight for each source, so the driver holds one row per source."""
    spark = sized.sparkSession
    totals = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = [totals[s] for s in names]
    shares = [w for w, _ in zip(cycle(weights), names)]
    rows = []
    for name, size, target in zip(names, sizes, water_fill(sizes, shares, sum(sizes), most_epochs)):
        whole, need = divmod(round(target), size) if size else (0, 0)
        rows.append((name, size, float(target), whole, need))
    kind = sized.schema["source"].dataType.simpleString()
    head = f"from_source {kind}, source_size long, target double, whole long, need long"
    plan = F.broadcast(spark.createDataFrame(rows, head))

    def ends(parts: DataFrame, order: str) -> DataFrame:
        """Per source the part, in ``order``, within which ``need`` words are reached."""
        at = parts.withColumn("before", _running(order))
        at = at.join(plan, at["source"].eqNullSafe(plan["from_source"]))
        return at.where((F.col("before") < F.col("need")) & (F.col("need") <= F.col("before") + F.col("size")))

    ranged = sized.withColumn("range", F.shiftright("place", 64 - RANGE_BITS))
    last = ends(ranged.groupBy("source", "range").agg(F.sum("size").alias("size")), "range")
    last = spark.createDataFrame(
        last.select("source", "range", "before").collect(), f"s {kind}, r long, already long")
    inside = ranged.join(F.broadcast(last), ranged["source"].eqNullSafe(last["s"]) & (ranged["range"] == last["r"]))
    inside = inside.groupBy("source", "place").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows"), F.first("already").alias("already"))
    inside = inside.withColumn("before", F.col("already") + _running("place")).join(
        plan, inside["source"].eqNullSafe(plan["from_source"]))
    stops = inside.where((F.col("before") < F.col("need")) & (F.col("need") <= F.col("before") + F.col("size")))
    stops = {r["source"]: (r["place"], r["rest"]) for r in stops.select(
        "source", "place", F.expr("(need - before) div rows").alias("rest")).collect()}
    return spark.createDataFrame([(*row[:4], *stops.get(row[0], (None, 0))) for row in rows], head.replace("need long", "stop long, rest long"))


def mix_sizes(
    docs: DataFrame, weights: Sequence[float], most_epochs: float = 3, seed: int = 0,
    doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken``, sizes
    in words.  Null and empty texts have size 0; repeated rows stand next to each
    other in the shuffle and are taken alike."""
    sized = saved(docs.select(F.col(doc_id).alias("doc_id"), *_sized(docs, seed, doc_id, text, source)), "mix-sizes")
    plan = plan_mix(sized, weights, most_epochs)
    mixed = sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["from_source"]))
    taken = F.col("whole") * F.col("size") + F.when(F.col("place") < F.col("stop"), F.col("size")).when(
        F.col("place") == F.col("stop"), F.least("rest", "size")).otherwise(0)
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mix_documents(
    docs: DataFrame, weights: Sequence[float], most_epochs: float = 3, seed: int = 0,
    doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """The documents of the mix, columns unchanged: a row for each time a
    document is taken.  Where a source's last pass ends inside a document, that
    row holds the words it takes, joined by blanks."""
    sized = saved(docs.select(*_sized(docs, seed, doc_id, text, source)), "mix-sizes")
    plan = plan_mix(sized, weights, most_epochs)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *_sized(docs, seed, doc_id, text, source))
    mixed = rows.join(F.broadcast(plan), rows["source"].eqNullSafe(plan["from_source"]))
    body = F.col("row")[text]
    times = F.col("whole") + F.when(F.col("place") < F.col("stop"), 1).otherwise(0)
    words = F.slice(F.regexp_extract_all(full_text(body), F.lit(WORD), F.lit(0)), 1, F.greatest("rest", F.lit(0)).cast("int"))
    part = F.when((F.col("place") == F.col("stop")) & (F.col("rest") > 0), F.array(F.array_join(words, " "))).otherwise(F.array().cast("array<string>"))
    taken = mixed.select("row", F.explode(F.concat(F.array_repeat(body, times.cast("int")), part)).alias("taken"))
    return taken.select(*[F.col("taken").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
