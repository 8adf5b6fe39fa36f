"""Exact duplicate marking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitext.operators.skew import salted_join


def mark_exact_duplicates(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``exact_duplicate_seen``: true for every row whose ``keys`` equal
    those of a row earlier in ``order`` (unique columns), false for the first.
    Null keys compare equal.

    The first occurrence of each key is found with a grouped ``min`` whose
    partial aggregation collapses hot keys before the shuffle, and joined
    back with hot keys split over many tasks.  A window partitioned by the
    keys would put all copies of a boilerplate key into one task."""
    keys = list(keys)
    nk = [f"_k{i}" for i in range(len(keys))]
    # Null-safe keys: a struct of (is null, value) per key column.
    keyed = df.withColumns({n: F.struct(F.col(k).isNull().alias("n"), F.col(k).alias("v")) for n, k in zip(nk, keys)})
    first = keyed.groupBy(*nk).agg(F.min(F.struct(*order)).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    joined = salted_join(keyed, first, nk, "_rows", [F.col(o) for o in order])
    seen = F.struct(*[F.col(o) for o in order]) != F.col("_first")
    return joined.withColumn("exact_duplicate_seen", seen).drop("_first", "_rows", *nk)
