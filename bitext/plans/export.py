"""Jobs over text exports: read one back, compare it with its report, and write
training texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.operators.sampling import assign_split
from bitext.plans.pairs import load_clean_pairs
from bitext.session import new_run_dir
from bitext.sources.export import parse_export_lines
from bitext.sources.reports import read_report, write_report
from bitext.sources.tables import Tables


def read_pairs_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the export lines back into ``dataset_id, index, text1, text2``.
    Lines that do not parse are written, with ``file_name`` and ``line_no``,
    to a quarantine table under ``out_dir``."""
    lines = Tables(spark, tables_dir).export_lines()
    pairs, quarantine = parse_export_lines(lines)
    write_report(quarantine, f"{out_dir or new_run_dir(spark, 'read_pairs_text')}/quarantine")
    return pairs.select("dataset_id", "index", "text1", "text2")


def reconcile_export_with_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per accepted or exported key: its exported lines, their distinct
    texts, and what is wrong with it, if anything.  Lines that do not parse are
    set aside under ``quarantine``."""
    t = Tables(spark, tables_dir)
    pairs, quarantine = parse_export_lines(t.export_lines())
    write_report(quarantine, f"{out_dir or new_run_dir(spark, 'reconcile_export_with_report')}/quarantine")
    exported = pairs.groupBy("dataset_id", "index").agg(
        F.count(F.lit(1)).alias("export_rows"), F.count_distinct(F.struct("text1", "text2")).alias("export_texts"))
    reported = t.prior_report().groupBy("dataset_id", "index").agg(
        F.coalesce(F.bool_or("eval"), F.lit(False)).alias("accepted"))
    both = exported.join(reported, ["dataset_id", "index"], "full").fillna(0, ["export_rows", "export_texts"])
    both = both.filter((F.col("export_rows") > 0) | F.col("accepted"))
    status = (
        F.when(F.col("export_rows") == 0, "missing")
        .when(F.col("accepted").isNull(), "unreported")
        .when(~F.col("accepted"), "rejected")
        .when(F.col("export_texts") > 1, "conflict")
        .when(F.col("export_rows") > 1, "repeated")
        .otherwise("ok")
    )
    return both.select("dataset_id", "index", "export_rows", "export_texts", status.alias("status"))


def write_training_texts(spark: SparkSession, tables_dir: str, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned texts of accepted pairs, one folder for each split;
    labels are those that the report's split gives the same keys."""
    accepted = Tables(spark, tables_dir).prior_report().filter("eval").select("dataset_id", "index").distinct()
    texts = load_clean_pairs(spark, tables_dir).join(accepted, ["dataset_id", "index"], "left_semi")
    texts = assign_split(texts.select("dataset_id", "index", "text1", "text2"), seed)
    path = f"{out_dir or new_run_dir(spark, 'write_training_texts')}/texts"
    write_report(texts, path, partition_by=("split",))
    return read_report(spark, path).select("dataset_id", "index", F.col("split").cast("string").alias("split"), "text1", "text2")
