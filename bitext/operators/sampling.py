"""Ordered limits and reproducible splits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Split labels and their probabilities, in the order the cumulative cut-offs
# are applied.
DEFAULT_SPLITS = {"train": 0.90, "val": 0.01, "test": 0.09}


def first_rows(df: DataFrame, n: int, order: Sequence[str] = ("dataset_id", "index")) -> DataFrame:
    """The first ``n`` rows in ``order`` (a bounded top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def last_rows(df: DataFrame, n: int = 20, k: int | None = None,
              order: Sequence[str] = ("dataset_id", "index")) -> DataFrame:
    """The last ``n`` rows in ``order``, returned in ascending order; with
    ``k``, only the k-th (0-based) of them, or nothing when ``k`` >= count.
    Remaining columns break ties so the result is deterministic."""
    rest = [c for c in df.columns if c not in order]
    desc = [F.col(c).desc_nulls_last() for c in (*order, *rest)]
    asc = [F.col(c).asc_nulls_first() for c in (*order, *rest)]
    tail = df.orderBy(*desc).limit(n)
    tail = tail.orderBy(*asc)
    if k is not None:
        tail = tail.offset(k).limit(1)
    return tail


def uniform_from_key(seed: int, *cols: str) -> Column:
    """A value in [0, 1) that depends only on ``seed`` and the key columns,
    never on partitioning or row order."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def assign_split(df: DataFrame, seed: int = 0, weights: Mapping[str, float] = DEFAULT_SPLITS,
                 key: Sequence[str] = ("dataset_id", "index")) -> DataFrame:
    """Keep accepted rows (when an ``eval`` column exists) and label each row
    independently with a split drawn from ``weights`` by a seeded hash of its
    key: equal keys get equal labels, reruns agree, no shuffle is needed."""
    if "eval" in df.columns:
        df = df.filter(F.col("eval") == F.lit(True))
    u = uniform_from_key(seed, *key)
    label = None
    cum = 0.0
    names = list(weights)
    for i, name in enumerate(names):
        cum += weights[name]
        if i == len(names) - 1:
            label = F.lit(name) if label is None else label.otherwise(F.lit(name))
        else:
            label = F.when(u < F.lit(cum), F.lit(name)) if label is None else label.when(u < F.lit(cum), F.lit(name))
    return df.withColumn("split", label)
