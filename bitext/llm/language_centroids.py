"""Language identification by nearest centroid.

A text becomes a vector of hashed character n-grams weighted by TF-IDF and
scaled to length one.  Each language is described by several centroids, found by
spherical k-means among its own training texts, so that prose, lists and
shouting of one language need not share a centre.  A text gets the language
of the centroid with the highest cosine; where even that is far away, the
prediction is marked as rejected.

The classifier is fitted on a sample: about ``per_language`` texts of every label.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitext.llm.tables import saved

SLOT_BITS = 13
SLOTS = 1 << SLOT_BITS
CHUNK = 1 << 20
BATCH = 256


@dataclass(frozen=True)
class Centroids:
    """Row i of ``vectors`` is a centre of ``languages[i]``."""

    languages: list[str]
    vectors: np.ndarray
    idf: np.ndarray


def ngram_counts(text: str) -> np.ndarray:
    """Counts of hashed 2- and 3-grams of the lower-cased text, in which every
    run of other characters than letters is one blank."""
    counts = np.zeros(SLOTS, np.float32)
    for start in range(0, len(text), CHUNK):  # neighbours overlap by two characters
        codes = np.frombuffer(text[max(0, start - 2):start + CHUNK].lower().encode("utf-32-le", "replace"), "<u4")
        blank = (codes < 0x41) | ((codes > 0x5A) & (codes < 0x61)) | ((codes > 0x7A) & (codes < 0xC0))
        codes = np.where(blank, np.uint32(32), codes)
        codes = codes[~(blank & np.concatenate([[False], blank[:-1]]))]
        two = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
        three = two[:-1] * np.uint32(0x85EBCA77) + codes[2:]
        for grams in (two, three):
            slots = (grams * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - SLOT_BITS)
            counts += np.bincount(slots, minlength=SLOTS).astype(np.float32)
    return counts


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * idf)


def _centres(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means; each new first centre is the text farthest from the others."""
    centres = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([vectors[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))]))
    return centres


def fit_centroids(
    labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
    per_language: int = 500, clusters: int = 3,
) -> Centroids:
    """Learn from rows with a label and a text that holds a letter.

    Rows are drawn by a hash of their id, so reruns agree."""
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    usable = usable.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(doc_id).alias("place"))
    counts = usable.groupBy("lang").count()
    share = F.pmod("place", F.lit(1_000_000)) / 1_000_000
    drawn = usable.join(F.broadcast(counts), "lang").where(share * F.col("count") < per_language).select("lang", "text")
    drawn = saved(drawn, "language-sample")

    def seen(frame: pd.DataFrame) -> pd.DataFrame:
        texts = sum((ngram_counts(t) > 0).astype(np.int64) for t in frame["text"])
        return pd.DataFrame({"texts": [len(frame)], "seen": [texts.tolist()]})

    found = drawn.groupBy("lang").applyInPandas(seen, "texts long, seen array<long>").collect()
    if not found:
        return Centroids([], np.zeros((0, SLOTS), np.float32), np.ones(SLOTS, np.float32))
    idf = np.log((1 + sum(r["texts"] for r in found)) / (1 + np.sum([r["seen"] for r in found], axis=0))).astype(np.float32)

    def centres(key: tuple[str], frame: pd.DataFrame) -> pd.DataFrame:
        vectors = _weighted(np.stack([ngram_counts(t) for t in frame["text"]]), idf)
        return pd.DataFrame({"lang": key[0], "centre": _centres(vectors, clusters).tolist()})

    rows = sorted(drawn.groupBy("lang").applyInPandas(centres, "lang string, centre array<float>").collect())
    return Centroids([r["lang"] for r in rows], np.array([r["centre"] for r in rows], np.float32), idf)


def identify(
    docs: DataFrame, model: Centroids, doc_id: str = "doc_id", text: str = "text", least_cosine: float = 0.1
) -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score, rejected``.

    ``score`` is the cosine to the nearest centroid.  Texts without a letter,
    null ones included, are ``und`` with score 0, as is every text if the model
    knows no language.  ``rejected`` marks texts far from every centroid."""
    id_type = docs.select(doc_id).schema[0].dataType.simpleString()
    names = ["doc_id", "lang_pred", "score", "rejected"]

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                texts = [t if t and any(map(str.isalpha, t)) and model.languages else "" for t in part.column(1).to_pylist()]
                near = np.zeros(len(texts))
                found = ["und"] * len(texts)
                if any(texts):
                    cosines = _weighted(np.stack([ngram_counts(t) for t in texts]), model.idf) @ model.vectors.T
                    near = np.clip(cosines.max(axis=1), 0, 1).astype(np.float64)
                    found = [model.languages[i] if t else "und" for i, t in zip(cosines.argmax(axis=1), texts)]
                    near[[not t for t in texts]] = 0
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(found), pa.array(near), pa.array(near < least_cosine)], names)

    return docs.select(doc_id, text).mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double, rejected boolean")
