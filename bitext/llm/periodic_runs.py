"""Stretches of a text in which the same words come round again and again.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are equal) that holds at least ``LEAST_PERIODS`` periods and
``LEAST_WORDS`` words, and that neither neighbour extends.  Each of its words
therefore occurs ``LEAST_PERIODS`` times or more.  A text is split at all words
that occur less often in it, each piece again at the words that are too rare in
the piece, until nothing changes.  Ordinary prose falls apart within a few
rounds; only the segments that survive are compared with themselves at every
lag."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bitext.llm.tables import WORD

LEAST_WORDS = 6
LEAST_PERIODS = 4
BATCH = 128

Run = tuple[int, int, int]


def segments(words: list[str]) -> Iterator[tuple[int, int]]:
    """Start and end of every stretch in which all words occur often enough to
    belong to a run."""
    unsettled = [(0, len(words))]
    while unsettled:
        start, end = unsettled.pop()
        if end - start < LEAST_WORDS:
            continue
        counts = Counter(words[start:end])
        rare = {w for w, n in counts.items() if n < LEAST_PERIODS}
        if not rare:
            yield start, end
            continue
        for i in range(start, end):
            if words[i] in rare:
                unsettled.append((start, i))
                start = i + 1
        unsettled.append((start, end))


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items of ``a`` and ``b`` are equal."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        differ = a[at:min(at + step, n)] != b[at:min(at + step, n)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return n


def lag_scan(codes: np.ndarray) -> list[Run]:
    """(start, length, period) of every run in a segment.

    At lag ``q`` a run agrees with itself in at least three periods, so also at
    three multiples of ``q`` in succession: only those places are compared at
    first.  Places deep inside a run whose period divides ``q`` are passed over,
    which keeps one long run from being measured at every multiple."""
    found: dict[tuple[int, int], int] = {}
    period, until = np.ones(len(codes), np.int64), np.zeros(len(codes), np.int64)
    ahead = LEAST_PERIODS - 1
    for q in range(1, len(codes) // LEAST_PERIODS + 1):
        marks = codes[::q]
        same = marks[:-1] == marks[1:]
        hits = same[:len(same) - ahead + 1].copy()
        for k in range(1, ahead):
            hits &= same[k:len(same) - ahead + 1 + k]
        places = np.flatnonzero(hits) * q
        places = places[(q % period[places] != 0) | (until[places] <= places + ahead * q)]
        done = 0
        for at in places.tolist():
            if at < done:
                continue
            done = at + _agreeing(codes[at:], codes[at + q:])
            start = at - _agreeing(codes[:at][::-1], codes[:at + q][::-1])
            end = done + q
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * q) and (start, end) not in found:
                found[start, end] = q
                period[start:end], until[start:end] = q, end
    return [(start, end - start, q) for (start, end), q in found.items()]


def find_runs(words: list[str]) -> list[Run]:
    """(start, length, period) of every run, by start, then period."""
    found = []
    for start, end in segments(words):
        codes: dict[str, int] = {}
        segment = np.array([codes.setdefault(w, len(codes)) for w in words[start:end]])
        found += [(start + s, n, q) for s, n, q in lag_scan(segment)]
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], runs: list[Run]) -> list[str]:
    """The words without those that a run repeats after its first period."""
    dropped = bytearray(len(words))
    for start, n, q in runs:
        dropped[start + q:start + n] = b"\1" * (n - q)
    return [w for w, gone in zip(words, dropped) if not gone] if runs else words


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``; ``runs``, all runs by start, then period,
    places and lengths counted in words; ``strongest``, the run that holds most
    periods (of equal ones the first, then the one of smaller period), null
    without runs; ``collapsed``, the words outside runs and the first period of
    each run, joined by single spaces.

    Null and empty texts have no runs and collapse to the empty text.  Repeated
    rows each get their own result.  No rows are exchanged."""
    word = re.compile(WORD)
    run_type = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
    names = ["doc_id", "runs", "strongest", "collapsed"]

    def as_row(run: Run) -> dict[str, int]:
        return dict(zip(("start", "length", "period"), run))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                found, best, left = [], [], []
                for body in part.column(1).to_pylist():
                    words = word.findall(body or "")
                    runs = find_runs(words)
                    found.append([as_row(r) for r in runs])
                    top = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
                    best.append(top and as_row(top))
                    left.append(" ".join(collapsed(words, runs)))
                columns = [part.column(0), pa.array(found, pa.list_(run_type)), pa.array(best, run_type), pa.array(left, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names)

    run = "struct<start:long,length:long,period:long>"
    id_type = docs.select(doc_id).schema[0].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(work, f"doc_id {id_type}, runs array<{run}>, strongest {run}, collapsed string")
