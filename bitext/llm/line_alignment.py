"""Removal of passages that an earlier document already holds.

A passage is a run of at least ``least_words`` words, wherever its lines break.
Every run of that length that also stands in an earlier document is deleted, so
longer passages go as a whole, however often or in whatever order a document
repeats them.  The first copy always stays.

To spare most texts the comparison of all their runs, each run is known by its
rarest part: of the short word sequences in it, the one with the smallest hash.
Equal runs have equal parts.  Neighbouring runs mostly share theirs and form a
stretch.  Only stretches whose part stands more than once are compared, first as a
whole; those that no earlier document holds are then compared run by run, unless all
stretches with that part are equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from bitext.llm.tables import full_text, saved

LEAST_WORDS = 40
BATCH = 256

_ODD = np.uint64(0x9E3779B97F4A7C15)


class Codes(dict):
    """Hashes of words, remembered."""

    def __missing__(self, word: str) -> int:
        code = self[word] = int.from_bytes(blake2b(word.encode(), digest_size=8).digest(), "little")
        return code

    def of(self, text: str) -> np.ndarray:
        if len(self) > 500_000:
            self.clear()
        words = text.split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def run_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` words, made from those of shorter runs."""

    def joined(runs: np.ndarray, shift: int) -> np.ndarray:
        x = (runs[:-shift] ^ (runs[:-shift] >> np.uint64(29))) * _ODD + runs[shift:]
        return (x ^ (x >> np.uint64(32))) * _ODD

    if len(codes) < width:
        return codes[:0]
    done = 1
    while 2 * done <= width:
        codes, done = joined(codes, done), 2 * done
    return joined(codes, width - done) if done < width else codes


def rare_parts(codes: np.ndarray, least_words: int) -> np.ndarray:
    """For every run of ``least_words`` words the smallest hash of a part of it."""
    if len(codes) < least_words:
        return codes[:0]
    size = max(least_words // 4, 1)
    least, done, width = run_hashes(codes, size), 1, least_words - size + 1
    while done < width:
        step = min(done, width - done)
        least, done = np.minimum(least[:-step], least[step:]), done + step
    return least


def stretches(codes: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring runs with one rarest part: that part, a hash of the runs, the
    first one's place and their number."""
    parts = rare_parts(codes, least_words)
    if not len(parts):
        return parts, parts, parts.view(np.int64), parts.view(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]]))
    return parts[starts], np.add.reduceat(run_hashes(codes, least_words), starts), starts, np.diff(np.append(starts, len(parts)))


_LAST_SPACE = 0x3000
_IS_SPACE = np.array([chr(i).isspace() for i in range(_LAST_SPACE + 2)])


def word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``text.split()`` begins and ends."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    edges = np.diff(np.concatenate([[True], _IS_SPACE[np.minimum(codes, _LAST_SPACE + 1)], [True]]).astype(np.int8))
    return np.flatnonzero(edges < 0), np.flatnonzero(edges > 0)


def without_runs(text: str, runs: list[dict[str, int]], least_words: int) -> tuple[str, list[dict[str, int]]]:
    """``text`` without ``runs`` (``count`` neighbours from word ``start`` on), and the deleted
    spans.  Of the white space around a span, the side with more line breaks stays."""
    begins, ends = word_places(text)
    spans: list[list[int]] = []
    for start, end in sorted((r["start"], r["start"] + r["count"] - 1 + least_words) for r in runs):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(end, spans[-1][1])
        else:
            spans.append([start, end])
    left, removed, at = [], [], 0
    for first, end in spans:
        begin, stop = int(begins[first]), int(ends[end - 1])
        before = int(ends[first - 1]) if first else 0
        after = int(begins[end]) if end < len(begins) else len(text)
        if first and (end == len(begins) or text.count("\n", before, begin) < text.count("\n", stop, after)):
            begin = before
        else:
            stop = after
        left.append(text[at:begin])
        removed.append({"start": begin, "end": stop})
        at = stop
    return "".join([*left, text[at:]]), removed


def _flat(nodes: pa.Array, rows: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    """One row per array element, with the node that its arrays belong to."""
    owner = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    columns = [pa.array(np.concatenate(c).view(np.int64)) for c in zip(*rows)]
    return pa.RecordBatch.from_arrays([nodes.take(pa.array(owner)), *columns], ["node", *names])


def _stretches(docs: DataFrame, least_words: int) -> DataFrame:
    """``node, part, whole, start, count`` of the stretches of each document."""
    names = ["part", "whole", "start", "count"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes()
        for batch in batches:
            for begin in range(0, batch.num_rows, BATCH):
                piece = batch.slice(begin, BATCH)
                yield _flat(piece.column(0), [stretches(codes.of(t.as_py()), least_words) for t in piece.column(1)], names)

    return docs.mapInArrow(run, StructType([docs.schema["node"], *[StructField(n, LongType()) for n in names]]))


def _runs(docs: DataFrame, least_words: int) -> DataFrame:
    """``node, run, start`` of every run in the given ``stretches`` of each document."""
    names = ["run", "start"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes()
        for batch in batches:
            for begin in range(0, batch.num_rows, BATCH):
                piece, rows = batch.slice(begin, BATCH), []
                for text, wanted in zip(piece.column(1), piece.column(2)):
                    starts = np.concatenate([np.arange(x["start"], x["start"] + x["count"]) for x in wanted.as_py()])
                    rows.append((run_hashes(codes.of(text.as_py()), least_words)[starts], starts))
                yield _flat(piece.column(0), rows, names)

    return docs.mapInArrow(run, StructType([docs.schema["node"], *[StructField(n, LongType()) for n in names]]))


def _with_first(members: DataFrame, key: str) -> DataFrame:
    """``members`` with the ``first`` node that holds their key.
    Both sides are plain shuffles, which Spark splits where a key is frequent."""
    return members.join(members.groupBy(key).agg(F.min("node").alias("first")), key)


def drop_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS
) -> DataFrame:
    """One row per document: ``row`` (the document without its text), ``text``
    (what is left of it), ``removed`` (``start, end`` of the deleted spans, in
    characters from 0).

    Earlier means a smaller id; of rows with one id, that of the smaller text hash.
    Fully repeated rows are one document and lose the same passages.  Null texts
    are returned as empty."""
    node = F.struct(F.col(doc_id).alias("id"), F.xxhash64(full_text(F.col(text))).alias("hash")).alias("node")
    texts = docs.select(node, full_text(F.col(text)).alias("text"))
    found = saved(_stretches(texts, least_words), "stretches")
    parts = found.groupBy("part").agg(F.count("*").alias("n"), (F.min("whole") < F.max("whole")).alias("differ")).where("n > 1")
    shared = saved(found.join(parts.select("part", "differ"), "part").drop("part"), "shared-stretches")
    shared = saved(_with_first(shared, "whole").select("node", "start", "count", "differ", (F.col("first") < F.col("node")).alias("repeated")), "shared-stretches")
    place = F.struct("start", "count")
    open_ones = shared.where("differ and not repeated").groupBy("node").agg(F.collect_list(place).alias("stretches"))
    runs = saved(_runs(texts.join(open_ones, "node").select("node", "text", "stretches"), least_words), "runs")
    repeated = _with_first(runs, "run").where("first < node").select("node", "start", F.lit(1).cast("long").alias("count"))
    repeated = shared.where("repeated").select("node", "start", "count").union(repeated)
    repeated = repeated.groupBy("node").agg(F.collect_list(place).alias("runs"))

    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(F.struct(*others).alias("row"), full_text(F.col(text)).alias("text"), node)
    rows = rows.join(repeated, "node", "left").select("row", "text", "runs")
    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    kind = pa.struct([("text", pa.string()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    @F.arrow_udf(StructType([StructField("text", StringType()), StructField("removed", ArrayType(span))]))
    def delete(texts: pa.Array, runs: pa.Array) -> pa.Array:
        left = [r.is_valid and dict(zip(("text", "removed"), without_runs(t.as_py(), r.as_py(), least_words))) or None for t, r in zip(texts, runs)]
        return pa.array(left, kind)

    # Only texts that lose something leave the JVM.
    edited = rows.withColumn("left", delete(F.when(F.col("runs").isNotNull(), F.col("text")), F.col("runs")))
    return edited.select("row", F.coalesce("left.text", "text").alias("text"), F.coalesce("left.removed", F.array().cast(ArrayType(span))).alias("removed"))
