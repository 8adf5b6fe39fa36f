"""Reports that are changed in place, by key.

Rows lie in buckets by a hash of their key.  A merge writes the buckets that hold
changed rows anew and leaves all others as they are.  It appends: the new files of
a bucket count only once ``commits`` names them, so readers see a merge whole or
not at all, and what a stopped merge left behind is never read.  One merge may
run on a report at a time.  Superseded files stay for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.session import new_run_dir

BUCKET, VERSION = "report_bucket", "report_version"
COMMITS = f"{BUCKET} int, {VERSION} string"


def _bucket(key: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int").alias(BUCKET)


def _newest(spark: SparkSession, path: str) -> DataFrame:
    """One row per bucket: its current version."""
    return spark.read.schema(COMMITS).parquet(f"{path}/commits").groupBy(BUCKET).agg(F.max(VERSION).alias(VERSION))


def _append(rows: DataFrame, changed: DataFrame, path: str, number: int) -> None:
    """Write ``rows``, which hold their bucket, then name them as the current
    version of the buckets in ``changed``."""
    version = F.lit(f"{number:08d}-{uuid.uuid4().hex}").alias(VERSION)
    rows.select("*", version).hint("rebalance", BUCKET).write.mode("append").partitionBy(BUCKET, VERSION).parquet(f"{path}/rows")
    changed.select(BUCKET, version).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def store_report(report: DataFrame, path: str, key: Sequence[str], buckets: int = 64) -> None:
    """Start a report at ``path`` from rows with distinct keys."""
    report.limit(0).write.mode("append").parquet(f"{path}/columns")
    every = report.sparkSession.range(buckets).select(F.col("id").cast("int").alias(BUCKET))
    _append(report.select("*", _bucket(key, buckets)), every, path, 0)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    schema = spark.read.parquet(f"{path}/columns").schema.add(BUCKET, "integer").add(VERSION, "string")
    # As many rows as there are buckets.
    newest = F.broadcast(_newest(spark, path))
    return spark.read.schema(schema).parquet(f"{path}/rows").join(newest, [BUCKET, VERSION], "left_semi").drop(VERSION)


def read_stored_report(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of the report."""
    return _stored(spark, path).drop(BUCKET)


def merge_report(rows: DataFrame, path: str, key: Sequence[str]) -> int:
    """Replace the stored rows that have the keys of ``rows`` and add those with
    new keys; keys in ``rows`` are distinct, and null equals null.

    Returns the number of buckets written: none if every row is stored already."""
    spark = rows.sparkSession
    stored, newest = _stored(spark, path), _newest(spark, path)
    buckets, last = newest.agg(F.count("*"), F.max(VERSION)).first()
    columns = [c for c in stored.columns if c != BUCKET]

    def equal(names: Sequence[str]) -> Column:
        return reduce(Column.__and__, [F.col(f"new.`{c}`").eqNullSafe(F.col(f"old.`{c}`")) for c in names])

    new = rows.select(*columns, _bucket(key, buckets))
    folder = new_run_dir(spark, "changed-report-rows")
    new.alias("new").join(stored.alias("old"), equal(columns), "left_anti").write.parquet(folder)
    changed = spark.read.schema(new.schema).parquet(folder)
    touched = changed.select(BUCKET).distinct()
    places = [r[0] for r in touched.collect()]
    if places:
        kept = stored.where(F.col(BUCKET).isin(places)).alias("old").join(changed.alias("new"), equal(key), "left_anti")
        _append(kept.unionByName(changed), touched, path, int(last.split("-")[0]) + 1)
    return len(places)
