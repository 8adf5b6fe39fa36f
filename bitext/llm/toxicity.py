"""Toxicity by two class-conditional Kneser-Ney language models.

One model is learned from toxic and one from ordinary documents.  As
Kneser-Ney smoothing has it, a word is as probable as the number of different
surroundings (the words before and after it) in which it stands, less a
discount.  A passage that copies repeat thus counts once, while an expression
that stands in many texts counts each time.  The discounted probability goes to
the word's share of the whole collection, to which both models back off: a rare
expression gets its probability from there and favours neither class.

A text's evidence is the difference of its two log-likelihoods per word.  Small
differences come from topic and language and would drown the rest in a long
text, so they count as none.  The discount and the least difference that counts
are those that best foretell labelled documents that the models have not seen;
a logistic curve, fitted on the same documents, turns evidence into a
probability.

Class counts come from a bounded sample of labelled documents, about
``per_class`` of each class; the shared counts cover every word of every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitext.llm.tables import full_text, saved

#: Discounts and least differences to choose from.
DISCOUNTS = (1.5, 2, 3, 4, 6, 8, 12)
LEAST_DIFFERENCES = (1, 1.5, 2, 2.5, 3)

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


@dataclass(frozen=True)
class ToxicityModel:
    """``words`` numbers the words that speak for a class from 1.  A row of
    ``difference`` holds a word's log-likelihood in the toxic minus that in the
    ordinary model, one column per choice of settings; row 0 is for all others.

    Without labelled documents of both classes every text scores alike, below one half."""

    words: dict[str, int]
    difference: np.ndarray
    slope: float = 0.0
    offset: float = -1.0

    def evidence(self, text: str | None) -> np.ndarray:
        found = [self.words.get(w, 0) for w in words_of(text)]
        known, count = np.unique(np.array(found, np.int64), return_counts=True)
        return count @ self.difference[known] / max(len(found), 1)


def _surroundings(sample: DataFrame) -> DataFrame:
    """Per word of the sample the number of its different surroundings in each class."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = words_of(text)
                columns = [[toxic] * len(words), words, ["", *words[:-1]][:len(words)], [*words[1:], ""][:len(words)]]
                kinds = [pa.bool_(), pa.string(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["toxic", "word", "before", "after"])

    places = sample.select("toxic", "text").mapInArrow(split, "toxic boolean, word string, before string, after string").distinct()
    return places.groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("ordinary"))


def _shares(docs: DataFrame, words: dict[str, int]) -> np.ndarray:
    """Share of each word in all words of all documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found = [words.get(w, 0) for w in words_of(text.as_py())]
                known, times = np.unique(np.array(found, np.int64), return_counts=True)
                total[known] += times
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["word", "times"])

    share = np.zeros(len(words) + 1)
    for row in docs.mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times")).toLocalIterator():
        share[row["word"]] = row["times"]
    return share / max(share.sum(), 1)


def _learn(sample: DataFrame, docs: DataFrame) -> ToxicityModel:
    """The model under every choice of settings."""
    counts = saved(_surroundings(sample), "toxicity-words")
    totals = counts.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).first()
    # A word in a single place has no count beyond the discount.
    known = counts.where(F.greatest("toxic", "ordinary") > min(DISCOUNTS)).orderBy("word").collect()
    share = _shares(docs, {r["word"]: i for i, r in enumerate(known, 1)})[1:]

    def log_likelihood(name: str, discount: float) -> np.ndarray:
        own = np.maximum(np.array([r[name] for r in known], float) - discount, 0) / max(totals[name] or 0, 1)
        return np.log(own + (1 - own.sum()) * share)

    columns = []
    for discount in DISCOUNTS:
        difference = log_likelihood("toxic", discount) - log_likelihood("ordinary", discount)
        columns += [np.where(np.abs(difference) < least, 0, difference) for least in LEAST_DIFFERENCES]
    table = np.stack(columns, axis=1)
    speaks = np.flatnonzero(table.any(axis=1))
    return ToxicityModel({known[i]["word"]: n for n, i in enumerate(speaks, 1)}, np.concatenate([np.zeros((1, table.shape[1])), table[speaks]]))


def _curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Log loss, slope and offset of the logistic curve, fitted by Newton steps
    and slightly held back so that separable examples give a finite slope."""
    scale = max(float(evidence.std()), 1e-9)
    x = np.stack([evidence / scale, np.ones(len(evidence))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        hold = np.diag([0.01, 0.01])
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + hold, x.T @ (toxic - p) - hold @ w)
        w += np.clip(step, -5, 5)
    loss = np.logaddexp(0, np.where(toxic, -1, 1) * (x @ w)).mean()
    return float(loss), float(w[0]) / scale, float(w[1])


def _calibrated(model: ToxicityModel, evidence: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Keep the settings that foretell these documents best, with their curve."""
    if not len(evidence) or toxic.all() or not toxic.any():
        return ToxicityModel(model.words, model.difference[:, :1])
    curves = [_curve(column, toxic) for column in evidence.T]
    best = min(range(len(curves)), key=lambda i: curves[i][0])
    speaks = np.flatnonzero(model.difference[:, best])
    place = {old: new for new, old in enumerate(speaks.tolist(), 1)}
    words = {w: place[i] for w, i in model.words.items() if i in place}
    return ToxicityModel(words, model.difference[[0, *speaks]][:, [best]], *curves[best][1:])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", per_class: int = 4000
) -> ToxicityModel:
    """Learn from the documents whose ids have a 0 or 1 in ``labels``; of
    contradicting labels the higher counts.

    At most about twice ``per_class`` labels are drawn, by a hash of the id, and
    sent to all tasks; a quarter of them only fits the curve."""
    labels = labels.where(F.col(toxic).isNotNull()).groupBy(F.col(doc_id).alias("id")).agg((F.max(toxic) > 0).alias("toxic"))
    count = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    most = F.when(F.col("toxic"), per_class / count.get(True, 1)).otherwise(per_class / count.get(False, 1))
    drawn = labels.where(share < most)
    texts = docs.select(F.col(doc_id).alias("doc_id"), full_text(F.col(text)).alias("text"))
    sample = saved(texts.join(F.broadcast(drawn), F.col("doc_id") == F.col("id")).select(
        "toxic", "text", (F.pmod(F.xxhash64("id", F.lit("curve")), F.lit(4)) == 0).alias("curve")), "toxicity-sample")
    model = _learn(sample.where("not curve"), docs.select(F.col(text)))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.evidence(t.as_py()).tolist() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["toxic", "evidence"])

    rows = sample.where("curve").select("toxic", "text").mapInArrow(weigh, "toxic boolean, evidence array<double>").collect()
    return _calibrated(model, np.array([r["evidence"] for r in rows]), np.array([r["toxic"] for r in rows], bool))


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, evidence, score, predicted``.

    Null and empty texts have no evidence either way.  Repeated rows score alike."""
    id_type = docs.select(doc_id).schema[0].dataType.simpleString()

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([model.evidence(t.as_py())[0] for t in batch.column(1)], float)
            chance = 1 / (1 + np.exp(-np.clip(model.slope * found + model.offset, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found), pa.array(chance)], ["doc_id", "evidence", "score"])

    scored = docs.select(doc_id, text).mapInArrow(score, f"doc_id {id_type}, evidence double, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
