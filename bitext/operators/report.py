"""Report shaping: verdict and metric filters, lean projection, repeated-row
handling and metric refresh."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bitext.operators.gates import joint_language_confidence
from bitext.operators.profile import beyond

LEAN_COLUMNS = (
    "dataset_id", "path", "src_file", "tgt_file", "index", "eval", "len_text1", "len_text2", "lang_identify_prob",
)
FULL_COLUMNS = (
    "dataset_id", "path", "src_file", "tgt_file", "index", "eval", "len_text1", "len_text2",
    "lang_identify_prob1", "lang_identify_prob2", "length_clash_diff_ratio", "number_clash_similarity",
)
AUDIT_COLUMNS = (
    "path", "src_file", "tgt_file", "index", "eval",
    "lang_identify_prob1", "lang_identify_prob2", "length_clash_diff_ratio", "number_clash_similarity",
)
KEY = ("dataset_id", "index")


def filter_by_verdict(report: DataFrame, keep: str = "accepted") -> DataFrame:
    """Accepted rows (``eval`` true) or rejected rows (``eval`` false); rows
    with a null verdict are in neither."""
    if keep == "accepted":
        return report.filter(F.col("eval") == F.lit(True))
    if keep == "rejected":
        return report.filter(F.col("eval") == F.lit(False))
    raise ValueError("keep must be 'accepted' or 'rejected'")


def filter_by_metric(report: DataFrame, metric: str, op: str, cutoff: float) -> DataFrame:
    """Rows strictly beyond a cut-off on one metric; nulls never qualify.
    The predicate is a plain comparison, so it reaches the Parquet scan."""
    return report.filter(beyond(metric, op, cutoff))


def project_report(report: DataFrame, shape: str = "lean") -> DataFrame:
    """Shape a judged table into the lean, full or audit report (no texts)."""
    if shape == "lean":
        if "lang_identify_prob" not in report.columns:
            report = report.withColumn("lang_identify_prob", joint_language_confidence(report))
        return report.select(*LEAN_COLUMNS)
    if shape == "full":
        return report.select(*FULL_COLUMNS)
    if shape == "audit":
        return report.select(*AUDIT_COLUMNS)
    raise ValueError("shape must be 'lean', 'full' or 'audit'")


def dedupe_rows(report: DataFrame, key: Sequence[str] = KEY) -> tuple[DataFrame, DataFrame]:
    """Collapse fully equal rows (nulls equal), then split off keys that still
    have several rows.  Returns ``(clean, quarantine)``: ``clean`` is unique on
    ``key``; ``quarantine`` holds every distinct row of a conflicting key.

    ``distinct`` aggregates partially, so copies of a hot key collapse before
    the shuffle; the per-key count then runs over distinct rows only."""
    distinct = report.distinct()
    counted = distinct.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    clean = counted.filter(F.col("_rows") == 1).drop("_rows")
    quarantine = counted.filter(F.col("_rows") > 1).drop("_rows")
    return clean, quarantine


def best_row_per_key(report: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """One row per key: the one with the largest ``lang_identify_prob1``, then
    ``lang_identify_prob2`` (nulls lowest); remaining ties by the other
    columns so the choice is deterministic."""
    rest = [c for c in report.columns if c not in key and c not in ("lang_identify_prob1", "lang_identify_prob2")]
    order = [F.col("lang_identify_prob1").desc_nulls_last(), F.col("lang_identify_prob2").desc_nulls_last()]
    order += [F.col(c).asc_nulls_first() for c in rest]
    w = Window.partitionBy(*key).orderBy(*order)
    return report.distinct().withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
