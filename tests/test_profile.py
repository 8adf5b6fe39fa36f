"""Report profiles on the documented small sample and on the test tables."""

from __future__ import annotations

import math
import statistics

import duckdb
import pytest
from pyspark.sql import functions as F

from bitext.operators import sampling
from bitext.operators.quantiles import exact_quantiles
from bitext.plans import reports


def _values(spark, xs=(1.0, 2.0, 3.0, 4.0, 100.0)):
    return spark.createDataFrame([(x,) for x in xs], "lang_identify_prob1 double")


def test_quantiles_independent_of_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("g"), ((F.col("id") * 7919) % 1000).cast("double").alias("value"))
    a = exact_quantiles(df.repartition(1), ["g"], {"q": 0.37})
    b = exact_quantiles(df.repartition(13), ["g"], {"q": 0.37})
    assert sorted(a.collect()) == sorted(b.collect())


def test_approx_percentiles_within_rank_bound(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    got = {r["metric"]: r for r in reports.describe_metrics_approx(spark, path).collect()}
    vals = [r[0] for r in duckdb.sql(
        f"SELECT len_text1 FROM '{path}/prior_report.parquet' WHERE len_text1 IS NOT NULL ORDER BY 1").fetchall()]
    n = len(vals)
    for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
        v = got["len_text1"][name]
        lo = sum(x < v for x in vals)
        hi = sum(x <= v for x in vals)
        exact = q * (n - 1)
        assert lo - 0.01 * n <= exact <= hi + 0.01 * n


def test_split_is_reproducible_and_balanced(spark, data_dir):
    rep = spark.read.parquet(f"{data_dir}/sf0.1/prior_report.parquet")
    a = sampling.assign_split(rep.repartition(3), seed=7).select("dataset_id", "index", "split")
    b = sampling.assign_split(rep.repartition(11), seed=7).select("dataset_id", "index", "split")
    assert a.exceptAll(b).count() == 0
    keys = a.distinct()
    n = keys.count()
    shares = {r["split"]: r["count"] / n for r in keys.groupBy("split").count().collect()}
    for label, p in sampling.DEFAULT_SPLITS.items():
        assert abs(shares.get(label, 0.0) - p) <= 0.01
