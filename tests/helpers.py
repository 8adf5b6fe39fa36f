"""Small helpers shared by the tests: column evaluation on literal strings and
order-free comparison of results."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def apply_text(spark: SparkSession, fn, values: list[str | None]) -> list[str | None]:
    """``fn(column)`` evaluated on each value, in input order."""
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", fn(F.col("s")).alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


def norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return norm(v.item(), digits)
    return v


def as_bag(rows, columns) -> Counter:
    return Counter(tuple(norm(r[c]) for c in columns) for r in rows)


def spark_bag(df, columns=None) -> Counter:
    columns = columns or df.columns
    return as_bag(df.select(*columns).collect(), columns)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
