"""Curation runs beyond the presets: from delivered line files, with a saved or
own language model, with an own list of steps, and into an earlier export."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.functions.text import flatten_lines
from bitext.operators import langid
from bitext.operators.clean import clean_pairs
from bitext.operators.pipeline import Step, audit_pairs, custom_step
from bitext.operators.report import FULL_COLUMNS
from bitext.plans.curate import PRESETS, exact_duplicate_step, judge_pairs, length_step, number_step, write_judged
from bitext.plans.language import PRODUCTION_LANG_THRESHOLD, fit_model, fitted_scorer
from bitext.plans.pairs import PRODUCTION_LENGTH_LIMIT, PRODUCTION_NUMBER_THRESHOLD, load_pairs
from bitext.session import cut_lineage, is_written, new_run_dir
from bitext.sources import corpora
from bitext.sources.export import export_line, parse_export_lines
from bitext.sources.linefiles import lines_of_blocks
from bitext.sources.reports import read_report, write_report
from bitext.sources.tables import Tables


def curate_line_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Production gates on pairs read from delivered line files.

    Writes the report of all pairs, the export of accepted ones, and under
    ``missing`` the corpora of the manifest that lack a file."""
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "curate_line_files")
    write_report(lines_of_blocks(t.line_files()), f"{out}/lines")
    lines = read_report(spark, f"{out}/lines")
    status = corpora.validate_manifest(t.manifest(), lines)
    write_report(status.filter(F.col("status") == "missing"), f"{out}/missing")
    judged = judge_pairs(corpora.read_corpora(t.manifest(), lines), PRESETS["full_report"], fitted_scorer(spark, tables_dir))
    return write_judged(judged, FULL_COLUMNS, out)


SAVED_MODEL_COLUMNS = (
    "dataset_id", "index", "eval", "len_text1", "len_text2", "lang1", "lang2",
    "lang_identify_prob1", "lang_identify_prob2", "length_clash_diff_ratio", "number_clash_similarity",
)


def label_step(score: Callable[[DataFrame], DataFrame], threshold: float) -> Step:
    """Passes pairs whose found languages, ``lang1`` and ``lang2``, are those
    expected; a missing expected language fails."""
    def apply(df: DataFrame, v: str) -> DataFrame:
        scored = score(df).withColumnsRenamed({"label1": "lang1", "label2": "lang2"})

        def fits(i: int) -> Column:
            same = F.col(f"lang{i}") == F.lower(f"expected_lang{i}")
            return F.coalesce(same & (F.col(f"lang_identify_prob{i}") > threshold), F.lit(False))

        return scored.withColumn(v, fits(1) & fits(2))

    return Step("language", apply, metrics=("lang1", "lang2", "lang_identify_prob1", "lang_identify_prob2"))


def curate_with_model(pairs: DataFrame, score: Callable[[DataFrame], DataFrame], out: str) -> DataFrame:
    """Curate raw pairs with a given language model.

    ``score`` adds ``label1``, ``label2`` and their probabilities to a pair table:
    ``partial(langid.score_pairs, scorer)`` for a saved model,
    ``partial(langid.score_pairs_with, predict)`` for a user's own."""
    steps = [label_step(score, PRODUCTION_LANG_THRESHOLD), length_step(PRODUCTION_LENGTH_LIMIT), number_step(PRODUCTION_NUMBER_THRESHOLD)]
    cleaned = cut_lineage(clean_pairs(pairs, with_lengths=True))
    return write_judged(audit_pairs(cleaned, steps), SAVED_MODEL_COLUMNS, out)


def curate_with_saved_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save a language model, then curate with what was saved."""
    out = out_dir or new_run_dir(spark, "curate_with_saved_model")
    write_report(fit_model(spark, tables_dir), f"{out}/model")
    scorer = langid.Scorer.from_model(read_report(spark, f"{out}/model"))
    return curate_with_model(load_pairs(spark, tables_dir), lambda df: langid.score_pairs(scorer, df), out)


def clean_step() -> Step:
    return Step("clean", lambda df, v: clean_pairs(df).withColumn(v, F.lit(True)))


def unescape_step() -> Step:
    """Turns ``&amp;`` into ``&``, once, and counts the replacements."""
    found = F.regexp_count("text1", F.lit("&amp;")) + F.regexp_count("text2", F.lit("&amp;"))

    def plain(text: str) -> Column:
        return F.replace(F.col(text), F.lit("&amp;"), F.lit("&"))

    return custom_step("unescape", F.lit(True), {"unescaped": found.cast("long")}, plain("text1"), plain("text2"))


def translated_step() -> Step:
    """Fails pairs whose target is a copy of the source."""
    verdict = (F.col("text1") != F.col("text2")) | (F.col("text1") == "")
    return custom_step("translated", verdict, {"translated": verdict})


def curate_with_steps(pairs: DataFrame, steps: Sequence[Step], out: str) -> DataFrame:
    """Run an ordered list of steps on every raw pair.  The report holds the
    key, ``eval`` and each step's own columns; the export holds the accepted pairs
    with their texts as the last step left them."""
    columns = ["dataset_id", "index", "eval", *(m for step in steps for m in step.metrics)]
    return write_judged(audit_pairs(pairs, steps), columns, out)


def curate_own_steps(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaning, two own steps and exact deduplication between the usual gates."""
    steps = [
        clean_step(), unescape_step(), translated_step(), length_step(PRODUCTION_LENGTH_LIMIT),
        exact_duplicate_step(), number_step(PRODUCTION_NUMBER_THRESHOLD),
    ]
    report = curate_with_steps(load_pairs(spark, tables_dir), steps, out_dir or new_run_dir(spark, "curate_own_steps"))
    return report.select(
        "dataset_id", "index", "eval", "unescaped", "translated", "exact_duplicate_seen",
        "length_clash_diff_ratio", "number_clash_similarity")


def _flat(pairs: DataFrame) -> DataFrame:
    return pairs.select("dataset_id", "index", flatten_lines("text1").alias("text1"), flatten_lines("text2").alias("text2"))


def pairs_to_add(candidates: DataFrame, exported: DataFrame) -> DataFrame:
    """The ``candidates`` whose key and texts the export lacks, one for each
    text pair; exported texts count both as stored and as cleaned."""
    texts = exported.select("text1", "text2").union(_flat(clean_pairs(exported)).select("text1", "text2")).distinct()
    new = candidates.join(exported.select("dataset_id", "index").distinct(), ["dataset_id", "index"], "left_anti")
    new = new.join(texts, ["text1", "text2"], "left_anti")
    first = new.groupBy("text1", "text2").agg(F.min(F.struct("dataset_id", "index")).alias("key"))
    return first.select("key.dataset_id", "key.index", "text1", "text2")


def started_export(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """The lines of the export in ``folder``, which starts as a copy of the earlier
    export in ``export_lines``."""
    if not is_written(spark, folder):
        lines = Tables(spark, tables_dir).export_lines()
        lines = lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
        lines.select(F.col("line").alias("value")).write.mode("overwrite").text(folder)
    return spark.read.text(folder).withColumnRenamed("value", "line")


def extend_text_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the curated pairs that an export lacks to it as further part files;
    earlier lines are not touched.  The export is the folder ``export`` of
    ``out_dir``, so a second run there finds nothing left to add."""
    folder = f"{out_dir or new_run_dir(spark, 'extend_text_export')}/export"
    judged = judge_pairs(load_pairs(spark, tables_dir), PRESETS["production"], fitted_scorer(spark, tables_dir))
    judged = cut_lineage(judged.select("dataset_id", "index", "text1", "text2", "eval"))
    exported, _ = parse_export_lines(started_export(spark, tables_dir, folder))
    new = cut_lineage(pairs_to_add(_flat(judged.filter("eval")), exported))
    new.select(export_line(new).alias("value")).write.mode("append").text(folder)
    return new
