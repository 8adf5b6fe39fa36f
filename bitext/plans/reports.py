"""Jobs over an existing curation report: verdict and metric filters,
projections, counts, distributions, per-corpus profiles and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.operators import profile, report as R, sampling
from bitext.operators.gates import joint_language_confidence
from bitext.operators.quantiles import exact_quantiles
from bitext.session import new_run_dir
from bitext.sources.reports import read_report, write_if_any, write_report
from bitext.sources.tables import Tables


def _report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).prior_report()


def joint_language_confidence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair language score (product of the sides' probabilities) per row."""
    rep = _report(spark, tables_dir)
    return rep.select("dataset_id", "index", joint_language_confidence(rep).alias("lang_identify_prob"))


def filter_by_verdict(spark: SparkSession, tables_dir: str, keep: str = "accepted") -> DataFrame:
    """Accepted (or rejected) report rows, all columns unchanged."""
    return R.filter_by_verdict(_report(spark, tables_dir), keep)


def filter_by_metric(spark: SparkSession, tables_dir: str, metric: str = "lang_identify_prob1",
                     op: str = "<", cutoff: float = 0.2) -> DataFrame:
    """Report rows strictly beyond a cut-off on one metric."""
    return R.filter_by_metric(_report(spark, tables_dir), metric, op, cutoff)


def project_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lean report of the accepted rows."""
    return R.project_report(R.filter_by_verdict(_report(spark, tables_dir)), "lean")


def count_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and accepted rows per corpus, plus a total row (dataset_id null)."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(F.col("eval") == F.lit(True)).alias("accepted")]
    return profile.with_total(_report(spark, tables_dir), "dataset_id", aggs)


def threshold_share(spark: SparkSession, tables_dir: str, metric: str = "lang_identify_prob1",
                    op: str = "<", cutoff: float = 0.2) -> DataFrame:
    """Per corpus and overall: rows beyond a cut-off, all rows, and the share."""
    aggs = [F.count_if(profile.beyond(metric, op, cutoff)).alias("beyond"), F.count(F.lit(1)).alias("rows")]
    out = profile.with_total(_report(spark, tables_dir), "dataset_id", aggs)
    return out.withColumn("share", F.when(F.col("rows") > 0, F.col("beyond") / F.col("rows")))


def describe_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics with exact interpolated percentiles per metric."""
    return profile.describe(_report(spark, tables_dir))


def describe_metrics_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics with approximate percentiles per metric."""
    return profile.describe_approx(_report(spark, tables_dir))


def add_to_profile(report: DataFrame, folder: str) -> DataFrame:
    """Save a summary of each corpus in ``report`` under ``folder``, replacing the
    one that a corpus has there already, and return all summaries in it."""
    spark = report.sparkSession
    found = profile.summarize_corpora(report)
    found.repartition("dataset_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dataset_id").parquet(folder)
    return spark.read.schema(found.schema).parquet(folder)


def merge_corpus_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile of each corpus and of all, merged from one saved summary per corpus.
    A later report only needs ``add_to_profile`` for the corpora that it holds."""
    folder = f"{out_dir or new_run_dir(spark, 'merge_corpus_profiles')}/summaries"
    return profile.merged_summaries(add_to_profile(_report(spark, tables_dir), folder))


def metric_histogram(spark: SparkSession, tables_dir: str, metric: str = "lang_identify_prob1",
                     bins: int = 10) -> DataFrame:
    """Equal-width histogram of one metric, empty bins included."""
    return profile.histogram(_report(spark, tables_dir), metric, bins)


def metric_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers per metric."""
    return profile.box_stats(_report(spark, tables_dir))


def profile_per_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus: rows, accepted rows, acceptance rate and exact medians of
    the main metrics."""
    rep = _report(spark, tables_dir)
    counts = rep.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("eval") == F.lit(True)).alias("accepted")
    ).withColumn("accept_rate", F.col("accepted") / F.col("rows"))
    names = {
        "lang_identify_prob1": "median_prob1", "lang_identify_prob2": "median_prob2",
        "length_clash_diff_ratio": "median_ratio", "number_clash_similarity": "median_similarity",
        "len_text1": "median_len1",
    }
    values = profile.long_metrics(rep, tuple(names), keep=("dataset_id",))
    med = exact_quantiles(values, ["dataset_id", "metric"], {"median": 0.5})
    wide = med.groupBy("dataset_id").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("median"))).alias(n) for m, n in names.items()]
    )
    return counts.join(wide, "dataset_id", "left").select(
        "dataset_id", "rows", "accepted", "accept_rate", *names.values()
    )


def long_pair_share(spark: SparkSession, tables_dir: str, min_length: int = 200) -> DataFrame:
    """Per corpus: rows, rows whose source is longer than ``min_length``
    characters, and their share."""
    rep = _report(spark, tables_dir)
    agg = rep.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("len_text1") > min_length).alias("long")
    )
    return agg.withColumn("share", F.col("long") / F.col("rows"))


def last_rows(spark: SparkSession, tables_dir: str, n: int = 20, k: int | None = None,
              keep: str = "rejected") -> DataFrame:
    """The last ``n`` distinct rows of the filtered report in file order,
    optionally only the k-th of them."""
    rows = R.filter_by_verdict(_report(spark, tables_dir), keep).distinct()
    return sampling.last_rows(rows, n, k)


def split_train_val_test(spark: SparkSession, tables_dir: str, seed: int = 0,
                         out_dir: str | None = None) -> DataFrame:
    """Label accepted report rows train/val/test by a seeded key hash, write
    the split table as Parquet (nothing when no row is accepted), and return
    it."""
    rep = _report(spark, tables_dir)
    split = sampling.assign_split(rep, seed)
    path = f"{out_dir or new_run_dir(spark, 'split_train_val_test')}/split"
    if write_if_any(split, path):
        return read_report(spark, path)
    return split.limit(0)


def split_sizes(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Rows per corpus and split label."""
    split = sampling.assign_split(_report(spark, tables_dir), seed)
    return split.groupBy("dataset_id", "split").agg(F.count(F.lit(1)).alias("rows"))


def dedupe_report_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collapse rows a restarted run wrote twice, quarantine keys whose rows
    disagree, write both tables and return the deduplicated report."""
    clean, quarantine = R.dedupe_rows(_report(spark, tables_dir))
    out = out_dir or new_run_dir(spark, "dedupe_report_rows")
    write_report(quarantine, f"{out}/quarantine")
    write_report(clean, f"{out}/report")
    return read_report(spark, f"{out}/report")
