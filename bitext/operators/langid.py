"""Language identification: multinomial naive Bayes over character n-grams.

The model is fitted with Spark aggregations from any ``(text, lang)`` table and
stored as rows ``(lang, feature, weight)``: one log-probability per label and
n-gram of the training texts, plus one prior row per label (feature
``<prior>``).  Scoring looks each text's n-grams up in a matrix of fixed size,
sums their weights and turns the per-label scores into a top label and its
softmax probability.  Texts are scored whole, where they are.

``model_scorer`` plugs in a user's own model instead (loaded once per Python
worker, fed Arrow batches); ``language_gate`` works with either.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bitext.functions.patterns import SPACE

NGRAM_SIZES = (1, 2, 3)
PRIOR_FEATURE = "<prior>"
UNKNOWN = "und"
# Held-out share of labelled samples: ids whose hash falls in bucket 0 of 5.
HOLDOUT_BUCKETS = 5
DEFAULT_TEMPERATURE = 4.0
# Rows of the weight matrix, and code points that are scored at a time.
BUCKETS = 1 << 18
WINDOW = 1 << 13
# One match per code point: it captures the n code points ahead and consumes
# one, so matches never start inside a surrogate pair.
GRAM_PATTERN = r"(?s)(?=(.{{{n}}}))."


def folded(text: Column | str) -> Column:
    """The text as n-grams see it."""
    col = F.col(text) if isinstance(text, str) else text
    return F.concat(F.lit(" "), F.lower(F.regexp_replace(col, f"{SPACE}+", " ")), F.lit(" "))


def ngrams(text: Column | str, sizes: Sequence[int] = NGRAM_SIZES) -> Column:
    """Character n-grams of the lower-cased text with white-space runs folded
    to one space (LF counts as a space) and one space of padding at each end.
    N-grams made only of spaces carry no information and are left out.

    Each size is one regular-expression pass that captures, at every code
    point, the ``n`` code points ahead of it, so the cost is linear in the
    text length."""
    t = folded(text)
    parts = [F.regexp_extract_all(t, F.lit(GRAM_PATTERN.format(n=n)), 1) for n in sizes]
    return F.filter(F.concat(*parts), lambda g: F.trim(g, F.lit(" ")) != "")


def normalize_label(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def holdout(sample_id: Column | str) -> Column:
    """True for the fixed 20% evaluation bucket of sample ids."""
    col = F.col(sample_id) if isinstance(sample_id, str) else sample_id
    return F.pmod(F.xxhash64(col), F.lit(HOLDOUT_BUCKETS)) == 0


def fit(samples: DataFrame, text_col: str = "text", lang_col: str = "lang",
        alpha: float = 1.0) -> DataFrame:
    """Fit the model table from labelled rows (null labels are skipped;
    repeated texts count each time).  Every n-gram of these rows is kept."""
    train = samples.filter(F.col(lang_col).isNotNull()).select(
        normalize_label(lang_col).alias("lang"), ngrams(text_col).alias("grams")
    )
    labels = sorted(r[0] for r in train.select("lang").distinct().collect())
    docs = train.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"))
    # A plain explode would first look for empty lists, and extract all n-grams again for it.
    found = train.select("lang", F.explode_outer("grams").alias("feature")).filter(F.col("feature").isNotNull())
    counts = found.groupBy("lang", "feature").agg(F.count(F.lit(1)).alias("c"))
    # Every n-gram with every label, gathered from one pass over the texts.
    wide = counts.groupBy("feature").agg(F.sum("c"), *[F.sum(F.when(F.col("lang") == x, F.col("c"))).alias(f"c{i}") for i, x in enumerate(labels)])
    cells = F.array(*[F.struct(F.lit(x).alias("lang"), F.coalesce(f"c{i}", F.lit(0)).alias("c")) for i, x in enumerate(labels)])
    grid = wide.select("feature", F.inline(cells.cast("array<struct<lang:string,c:bigint>>")))
    totals = grid.groupBy("lang").agg(F.sum("c").alias("mass"), F.count(F.lit(1)).alias("v"))
    weights = grid.join(F.broadcast(totals), "lang").select(
        "lang", "feature",
        F.log((F.col("c") + alpha) / (F.col("mass") + alpha * F.col("v"))).alias("weight"),
    )
    # The docs table has one row per label, so a global window over it is cheap.
    n_docs = F.sum("docs").over(Window.partitionBy())
    priors = docs.select(
        "lang", F.lit(PRIOR_FEATURE).alias("feature"), F.log(F.col("docs") / n_docs).alias("weight")
    )
    return weights.unionByName(priors)


def bucket_of(codes: np.ndarray, size: int) -> np.ndarray:
    """Bucket of the n-gram that starts at each place, by its code points."""
    mixed = np.full(len(codes) - size + 1, size, np.uint64)
    for k in range(size):
        mixed ^= codes[k:len(codes) - size + 1 + k]
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return (mixed >> np.uint64(7)).astype(np.int64) & (BUCKETS - 1)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def _buckets(features: list[str]) -> np.ndarray:
    """Bucket of each n-gram of a model."""
    codes, sizes = _codes("".join(features)), np.array([len(f) for f in features], np.int64)
    starts, buckets = np.cumsum(sizes) - sizes, np.zeros(len(features), np.int64)
    for size in np.unique(sizes):
        buckets[sizes == size] = bucket_of(codes, int(size))[starts[sizes == size]]
    return buckets


def _sums(texts: list[str], weights: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the summed weights of its known n-grams, a column per label, and
    their number.  Works through the texts in windows of fixed size, so a very
    long text needs no more memory than a short one."""
    codes = _codes("".join(texts))
    ends = np.cumsum([len(t) for t in texts])
    sums, counts = np.zeros((len(texts), weights.shape[1])), np.zeros(len(texts), np.int64)
    for start in range(0, len(codes), WINDOW):
        part = codes[start:start + WINDOW + max(NGRAM_SIZES) - 1]
        at = np.arange(start, min(start + WINDOW, len(codes)))
        owners = np.searchsorted(ends, at, side="right")
        left, letters = ends[owners] - at, part != 32
        for size in NGRAM_SIZES:
            if len(part) < size:
                continue
            bucket = bucket_of(part, size)[:WINDOW]
            filled = np.zeros(len(bucket), bool)
            for k in range(size):
                filled |= letters[k:k + len(bucket)]
            use = np.flatnonzero(known[bucket] & filled & (left[:len(bucket)] >= size))
            if len(use):
                owner = owners[use]
                firsts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
                sums[owner[firsts]] += np.add.reduceat(weights.take(bucket[use], axis=0), firsts, axis=0)
                counts[owner[firsts]] += np.diff(np.r_[firsts, len(owner)])
    return sums, counts


@dataclass
class Scorer:
    """A fitted model prepared for scoring: label order, priors and a matrix with
    a row of weights, one for each label, for every bucket of n-grams.

    N-grams are hashed into ``BUCKETS`` buckets, whose size does not depend on the
    model: an n-gram's probabilities add up with those of others in its bucket.
    So the matrix is sent to every task whatever the vocabulary, and texts are
    scored where they are, in Arrow batches, without an exchange."""

    labels: list[str]
    predict: Callable[[Column], Column]

    @classmethod
    def from_model(cls, model: DataFrame, temperature: float = DEFAULT_TEMPERATURE) -> "Scorer":
        prior_rows = model.filter(F.col("feature") == PRIOR_FEATURE).select("lang", "weight").collect()
        prior = {r["lang"]: r["weight"] for r in prior_rows}
        labels = sorted(prior)

        @F.pandas_udf("int")
        def bucket(features: pd.Series) -> pd.Series:
            return pd.Series(_buckets(features.tolist()), dtype="int32")

        features = model.filter(F.col("feature") != PRIOR_FEATURE)
        wide = features.groupBy("feature").agg(*[
            F.max(F.when(F.col("lang") == lab, F.exp("weight"))).alias(f"w{i}") for i, lab in enumerate(labels)])
        # At most one row per bucket comes back, whatever the size of the model.
        hashed = wide.groupBy(bucket("feature").alias("bucket")).agg(*[
            F.log(F.sum(f"w{i}")).alias(f"w{i}") for i in range(len(labels))]).toArrow()
        weights, known = np.zeros((BUCKETS, len(labels))), np.zeros(BUCKETS, bool)
        rows = hashed["bucket"].to_numpy()
        known[rows] = True
        for i in range(len(labels)):
            weights[rows, i] = hashed[f"w{i}"].to_numpy()
        return cls(labels, _matrix_scorer(model.sparkSession, labels, np.array([prior[x] for x in labels]), weights, known, temperature))


def _matrix_scorer(spark: SparkSession, labels: list[str], priors: np.ndarray, weights: np.ndarray, known: np.ndarray,
                   temperature: float) -> Callable[[Column], Column]:
    shared = spark.sparkContext.broadcast((weights, known))
    names = np.array([*labels, UNKNOWN], object)

    @F.pandas_udf("struct<label:string,prob:double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        sums, counts = _sums(texts.fillna("").tolist(), *shared.value)
        scored = counts > 0
        if not (len(labels) and scored.any()):
            return pd.DataFrame({"label": [UNKNOWN] * len(texts), "prob": [0.0] * len(texts)})
        logits = temperature * (sums + priors) / np.maximum(counts, 1)[:, None]
        # Sums depend on where windows begin in their last bits; equal texts must score alike.
        logits = logits.round(9)
        prob = 1.0 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        return pd.DataFrame({"label": names[np.where(scored, logits.argmax(axis=1), len(labels))], "prob": np.where(scored, prob.round(9), 0.0)})

    return lambda text: predict(folded(text))


def score_texts(scorer: Scorer, df: DataFrame, keys: Sequence[str], text_col: str = "text",
                carry: Sequence[str] = ()) -> DataFrame:
    """``keys``, ``carry`` and the top ``label`` and ``prob`` of ``text_col``
    for each row of ``df``.  Texts without a known n-gram get ``und`` and 0.0."""
    scored = df.select(*keys, *carry, scorer.predict(F.col(text_col)).alias("_p"))
    return scored.select(*keys, *carry, "_p.label", "_p.prob")


def score_pairs(scorer: Scorer, pairs: DataFrame) -> DataFrame:
    """``pairs`` plus ``label1``/``lang_identify_prob1`` for ``text1`` and
    ``label2``/``lang_identify_prob2`` for ``text2``."""
    return score_pairs_with(scorer.predict, pairs)


def language_gate(scored: DataFrame, threshold: float, verdict: str = "language_passed") -> DataFrame:
    """A side passes when its top label equals its lower-cased expected
    language and its probability is strictly above ``threshold``; a pair
    passes when both sides do.  A missing expected language is an error."""
    def side_ok(i: int) -> Column:
        expected = F.col(f"expected_lang{i}")
        checked = F.when(expected.isNull(), F.raise_error(F.lit("expected language missing"))).otherwise(
            F.lower(expected)
        )
        return (F.col(f"label{i}") == checked) & (F.col(f"lang_identify_prob{i}") > F.lit(float(threshold)))

    return scored.withColumn(verdict, side_ok(1) & side_ok(2))


def evaluate(scorer: Scorer, samples: DataFrame) -> DataFrame:
    """Per true label of the held-out bucket: rows, correct top labels and
    accuracy."""
    held = samples.filter(F.col("lang").isNotNull() & holdout("sample_id")).select(
        "sample_id", "text", normalize_label("lang").alias("truth")
    )
    scored = score_texts(scorer, held, ["sample_id"], "text", carry=("truth",))
    agg = scored.groupBy(F.col("truth").alias("lang")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == F.col("truth")).alias("correct")
    )
    return agg.withColumn("accuracy", F.col("correct") / F.col("n"))


def training_rows(samples: DataFrame) -> DataFrame:
    """Labelled samples outside the held-out bucket."""
    return samples.filter(F.col("lang").isNotNull() & ~holdout("sample_id"))


def model_scorer(load: Callable[[], Callable[[list[str]], tuple[list[str], list[float]]]]):
    """A column function scoring text with a user's own model.

    ``load()`` builds the model once per Python worker; the model takes a
    list of texts (LF already turned into spaces, nulls as empty strings) and
    returns their top labels and probabilities.  Batches arrive through
    Arrow, so the model sees many texts per call."""

    @F.pandas_udf("struct<label:string,prob:double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = load()
        for texts in batches:
            labels, probs = model(texts.fillna("").str.replace("\n", " ", regex=False).tolist())
            yield pd.DataFrame({"label": list(labels), "prob": [float(p) for p in probs]})

    return predict


def score_pairs_with(predict, pairs: DataFrame) -> DataFrame:
    """``pairs`` plus ``label1``/``lang_identify_prob1`` and
    ``label2``/``lang_identify_prob2`` from a ``model_scorer`` function; no
    shuffle, the model runs where the pairs are."""
    out = pairs.withColumns({"_p1": predict(F.col("text1")), "_p2": predict(F.col("text2"))})
    return out.withColumns({
        "label1": F.col("_p1.label"), "lang_identify_prob1": F.col("_p1.prob"),
        "label2": F.col("_p2.label"), "lang_identify_prob2": F.col("_p2.prob"),
    }).drop("_p1", "_p2")
