"""Review jobs: report rows next to their raw lines, and reports checked or
refreshed against a recomputation from the line files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.operators import report as R, sampling
from bitext.operators.gates import length_ratio_gate, number_agreement_gate
from bitext.operators.lineage import ROW_KEY, attach_source_text as attach
from bitext.operators.profile import beyond
from bitext.plans.pairs import load_clean_pairs
from bitext.session import is_written, new_run_dir
from bitext.sources.lineindex import fetch_lines, index_blocks
from bitext.sources.merged import merge_report, read_stored_report, store_report
from bitext.sources.reports import read_report, write_report
from bitext.sources.tables import Tables

EXAMPLE_COLUMNS = ("dataset_id", "index", "src_line", "tgt_line")


def attach_source_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw source and target lines behind every distinct report key."""
    t = Tables(spark, tables_dir)
    keys = t.prior_report().select(*ROW_KEY).distinct()
    return attach(keys, t.lines()).select(*EXAMPLE_COLUMNS)


def inspect_rejected_examples(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The last ``n`` distinct rejected rows with their raw lines."""
    t = Tables(spark, tables_dir)
    rows = sampling.last_rows(R.filter_by_verdict(t.prior_report(), "rejected").distinct(), n)
    return attach(rows, t.lines()).select(*EXAMPLE_COLUMNS)


def first_accepted_pair_per_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus, the accepted row with the smallest index and its raw lines."""
    t = Tables(spark, tables_dir)
    acc = R.filter_by_verdict(t.prior_report(), "accepted")
    first = acc.groupBy("dataset_id").agg(F.min(F.struct("index", "path", "src_file", "tgt_file")).alias("f"))
    first = first.select("dataset_id", "f.*")
    return attach(first, t.lines()).select(*EXAMPLE_COLUMNS)


def low_confidence_examples(spark: SparkSession, tables_dir: str, cutoff: float = 0.2) -> DataFrame:
    """Distinct rows with source-language confidence below ``cutoff``, with
    their raw lines."""
    t = Tables(spark, tables_dir)
    rows = t.prior_report().distinct().filter(beyond("lang_identify_prob1", "<", cutoff))
    rows = rows.select(*ROW_KEY, "lang_identify_prob1")
    return attach(rows, t.lines()).select("dataset_id", "index", "lang_identify_prob1", "src_line", "tgt_line")


def high_length_ratio_examples(spark: SparkSession, tables_dir: str, cutoff: float = 2.7) -> DataFrame:
    """Keys whose length ratio exceeds ``cutoff``, with their raw lines."""
    t = Tables(spark, tables_dir)
    rows = t.prior_report().filter(beyond("length_clash_diff_ratio", ">", cutoff))
    rows = rows.groupBy(*ROW_KEY).agg(F.max("length_clash_diff_ratio").alias("length_clash_diff_ratio"))
    return attach(rows, t.lines()).select(
        "dataset_id", "index", "length_clash_diff_ratio", "src_line", "tgt_line"
    )


def split_leakage_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical cleaned pairs carried by two or more accepted keys."""
    t = Tables(spark, tables_dir)
    keys = R.filter_by_verdict(t.prior_report(), "accepted").select("dataset_id", "index").distinct()
    pairs = load_clean_pairs(spark, tables_dir).join(keys, ["dataset_id", "index"], "left_semi")
    grouped = pairs.groupBy("text1", "text2").agg(
        F.count(F.lit(1)).alias("keys"), F.count_distinct("dataset_id").alias("corpora")
    )
    return grouped.filter(F.col("keys") >= 2)


def _recomputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = load_clean_pairs(spark, tables_dir, with_lengths=True)
    pairs = number_agreement_gate(length_ratio_gate(pairs, 1.7), 0.75)
    return pairs.select(
        "dataset_id", "index", "len_text1", "len_text2", "length_clash_diff_ratio", "number_clash_similarity"
    )


def report_metric_drift(spark: SparkSession, tables_dir: str, tolerance: float = 1e-9) -> DataFrame:
    """Distinct report rows whose stored length ratio or number similarity
    differs from a fresh recomputation by more than ``tolerance``."""
    rep = Tables(spark, tables_dir).prior_report().distinct()
    rep = rep.filter(F.col("length_clash_diff_ratio").isNotNull() & F.col("number_clash_similarity").isNotNull())
    old = rep.select(
        "dataset_id", "index",
        F.col("length_clash_diff_ratio").alias("old_ratio"),
        F.col("number_clash_similarity").alias("old_similarity"),
    )
    new = _recomputed(spark, tables_dir).select(
        "dataset_id", "index",
        F.col("length_clash_diff_ratio").alias("new_ratio"),
        F.col("number_clash_similarity").alias("new_similarity"),
    )
    joined = old.join(new, ["dataset_id", "index"])
    changed = (F.abs(F.col("old_ratio") - F.col("new_ratio")) > tolerance) | (
        F.abs(F.col("old_similarity") - F.col("new_similarity")) > tolerance
    )
    return joined.filter(changed).select("dataset_id", "index", "old_ratio", "new_ratio", "old_similarity", "new_similarity")


def refresh_report_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           prob_threshold: float = 0.3, length_limit: float = 1.7,
                           number_threshold: float = 0.75) -> DataFrame:
    """Merge recomputed lengths, length ratio and number similarity into the
    report in ``out_dir``, keep its language probabilities, re-derive ``eval``
    and return the report.  Keys without a pair keep their stored metrics, and
    parts of the report in which nothing changed are not written again.

    A folder without a report gets the prior one first (one row per key;
    repeated rows keep the most confident one)."""
    path = f"{out_dir or new_run_dir(spark, 'refresh_report_metrics')}/report"
    if not is_written(spark, f"{path}/commits"):
        store_report(R.best_row_per_key(Tables(spark, tables_dir).prior_report()), path, ("dataset_id", "index"))
    target = read_stored_report(spark, path)
    fresh = _recomputed(spark, tables_dir)
    metrics = ("len_text1", "len_text2", "length_clash_diff_ratio", "number_clash_similarity")
    fresh = fresh.select("dataset_id", "index", F.lit(True).alias("_hit"), *[F.col(m).alias(f"_new_{m}") for m in metrics])
    merged = target.join(fresh, ["dataset_id", "index"], "left")
    merged = merged.withColumns(
        {m: F.when(F.col("_hit"), F.col(f"_new_{m}")).otherwise(F.col(m)) for m in metrics}
    )
    ok = (
        (F.col("lang_identify_prob1") > prob_threshold)
        & (F.col("lang_identify_prob2") > prob_threshold)
        & (F.col("length_clash_diff_ratio") <= length_limit)
        & (F.col("number_clash_similarity") > number_threshold)
    )
    merged = merged.withColumn("eval", F.coalesce(ok, F.lit(False))).select(*target.columns)
    merge_report(merged, path, ("dataset_id", "index"))
    return read_stored_report(spark, path)


def index_line_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save an index of the delivered line files, with which ``raw_lines`` shows
    lines without reading whole files."""
    path = f"{out_dir or new_run_dir(spark, 'index_line_files')}/index"
    write_report(index_blocks(Tables(spark, tables_dir).line_files()), path)
    return read_report(spark, path)


def raw_lines(rows: DataFrame, blocks: DataFrame, index: DataFrame) -> DataFrame:
    """``rows`` of a report plus ``src_line`` and ``tgt_line`` as delivered, null
    where there is no such line, fetched through an index of the line files."""
    files = {"src_line": F.concat("path", "src_file"), "tgt_line": F.concat("path", "tgt_file")}
    wanted = rows.select(F.explode(F.array(*files.values())).alias("file_path"), F.col("index").alias("line_no"))
    lines = fetch_lines(wanted, blocks, index)
    for name, path in files.items():
        side = lines.select(F.col("file_path").alias("_path"), F.col("line_no").alias("_no"), F.col("line").alias(name))
        rows = rows.join(side, (path == F.col("_path")) & (F.col("index") == F.col("_no")), "left").drop("_path", "_no")
    return rows
