"""Joins onto keys that may be hot.

Joining a large table back to one row per key (its first occurrence, its
node in a graph) sends every row of a key to one task.  A boilerplate line
can hold a third of all rows, so such keys are split: each row of a hot key
gets one of ``buckets`` salts derived from its own columns, and the single
row of that key is copied once per salt.  Cold keys keep salt 0 and are not
copied.  The hot keys come from the per-key table itself, which carries a
row count.  Where more than ``MOST_HOT`` keys have ``hot_rows`` rows, only those
count as hot that hold more than one row in ``MOST_HOT``, so the list of hot keys
is always small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with at least this many rows is split over ``DEFAULT_BUCKETS`` tasks.
DEFAULT_HOT_ROWS = 100_000
DEFAULT_BUCKETS = 64
MOST_HOT = 10_000


def salted_join(
    big: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    rows_col: str,
    salt_from: Sequence[Column],
    how: str = "inner",
    hot_rows: int = DEFAULT_HOT_ROWS,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Join ``big`` to ``per_key`` (one row per key, ``rows_col`` = rows of
    that key in ``big``) on ``keys``, splitting hot keys over ``buckets``
    tasks.  ``salt_from`` are columns of ``big`` that spread a key's rows.
    Returns the joined rows without the helper columns."""
    keys = list(keys)
    hot = per_key.filter(F.col(rows_col) >= hot_rows)
    if hot.limit(MOST_HOT + 1).count() > MOST_HOT:
        hot = hot.filter(F.col(rows_col) > per_key.agg(F.sum(rows_col)).first()[0] // MOST_HOT)
    hot = F.broadcast(hot.select(*keys).withColumn("_hot", F.lit(True)))
    flagged = big.join(hot, keys, "left")
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(*salt_from), F.lit(buckets))).otherwise(F.lit(0))
    flagged = flagged.withColumn("_salt", salt.cast("int")).drop("_hot")
    copies = per_key.join(hot, keys, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("_hot")
    return flagged.join(copies, [*keys, "_salt"], how).drop("_salt")
