"""Curation jobs: from the manifest and its line files to a judged report and
the clean-pair text export.

One plan per run: read and pair the lines of usable corpora (cap applied to
raw line numbers), clean both sides, run every gate of the preset on every
pair, materialise the judged table once in the shared checkpoint folder,
then write the report (and, for the production presets, the export) from
that one evaluation.  Output folders are overwritten as a whole through
Spark's commit protocol, so a rerun after a stop replaces whatever a stopped
run left behind instead of appending to it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.operators import langid, neardup
from bitext.operators.clean import clean_pairs
from bitext.operators.dedup import mark_exact_duplicates
from bitext.operators.gates import joint_language_confidence, length_ratio_gate, number_agreement_gate
from bitext.operators.pipeline import Step, audit_pairs, screen_pairs as screen_chain
from bitext.operators.report import AUDIT_COLUMNS, FULL_COLUMNS, LEAN_COLUMNS
from bitext.plans.language import fitted_scorer
from bitext.plans.pairs import PRODUCTION_LENGTH_LIMIT, PRODUCTION_NUMBER_THRESHOLD, load_clean_pairs
from bitext.session import cut_lineage, new_run_dir
from bitext.sources import corpora
from bitext.sources.export import write_pairs_text
from bitext.sources.reports import read_report, write_report
from bitext.sources.tables import Tables

DEDUP_COLUMNS = (*AUDIT_COLUMNS, "min_hash_similarity1", "min_hash_similarity2")
DEDUP_EXACT_COLUMNS = (
    "path", "src_file", "tgt_file", "index", "eval",
    "length_clash_diff_ratio", "number_clash_similarity", "min_hash_similarity1", "min_hash_similarity2",
)


@dataclass(frozen=True)
class Preset:
    """Gate settings and report shape of a curation run.  A gate whose
    setting is ``None`` is not run.  ``cleaning`` switches options of the
    cleaners; ``reject_empty`` and ``multiset`` are those of the length and
    number gates."""

    name: str
    lang_threshold: float | None
    length_limit: float
    number_threshold: float
    near_duplicate: float | None
    columns: tuple[str, ...]
    accepted_only: bool
    export: bool
    cleaning: Mapping[str, bool] = field(default_factory=dict)
    reject_empty: bool = False
    multiset: bool = False


PRESETS = {
    "production": Preset("production", 0.3, 1.7, 0.75, None, LEAN_COLUMNS, True, True),
    "full_report": Preset("full_report", 0.3, 1.7, 0.75, None, FULL_COLUMNS, True, True),
    "audit": Preset("audit", 0.75, 2.0, 0.75, None, AUDIT_COLUMNS, False, False),
    "dedup": Preset("dedup", 0.75, 2.0, 0.75, 0.7, DEDUP_COLUMNS, False, False),
    "strict": Preset("strict", 0.3, 1.7, 0.75, None, FULL_COLUMNS, False, True,
                     {"protect_digits": True, "keep_space": True}, reject_empty=True, multiset=True),
    "dedup_exact": Preset("dedup_exact", None, 2.0, 0.75, 0.7, DEDUP_EXACT_COLUMNS, False, False),
}


def language_step(scorer: langid.Scorer, threshold: float) -> Step:
    def apply(df: DataFrame, v: str) -> DataFrame:
        return langid.language_gate(langid.score_pairs(scorer, df), threshold, verdict=v)

    return Step("language", apply, metrics=("lang_identify_prob1", "lang_identify_prob2"))


def length_step(limit: float, reject_empty: bool = False) -> Step:
    def apply(df: DataFrame, v: str) -> DataFrame:
        return length_ratio_gate(df, limit, verdict=v, reject_empty=reject_empty)

    return Step("length", apply, metrics=("length_clash_diff_ratio",))


def number_step(threshold: float, multiset: bool = False) -> Step:
    def apply(df: DataFrame, v: str) -> DataFrame:
        return number_agreement_gate(df, threshold, verdict=v, multiset=multiset)

    return Step("numbers", apply, metrics=("number_clash_similarity",))


def exact_duplicate_step() -> Step:
    """Passes the first pair, by key, of those with equal texts."""
    def apply(df: DataFrame, v: str) -> DataFrame:
        seen = mark_exact_duplicates(cut_lineage(df), ["text1", "text2"], ["dataset_id", "index"])
        return seen.withColumn(v, ~F.col("exact_duplicate_seen"))

    return Step("exact_duplicate", apply, cross_row=True, metrics=("exact_duplicate_seen",))


def near_duplicate_step(threshold: float) -> Step:
    def apply(df: DataFrame, v: str) -> DataFrame:
        # One small row per pair, materialised so later reads of the chain do
        # not rerun the multi-stage gate.
        judged = cut_lineage(neardup.pair_gate(df, threshold).withColumnRenamed("passed", v))
        return df.join(judged, ["dataset_id", "index"], "left")

    return Step("near_duplicate", apply, cross_row=True, metrics=("min_hash_similarity1", "min_hash_similarity2"))


def preset_steps(preset: Preset, scorer: langid.Scorer | None) -> list[Step]:
    """The preset's gates in chain order: language, length, near duplicates,
    numbers."""
    steps = []
    if preset.lang_threshold is not None:
        steps.append(language_step(scorer, preset.lang_threshold))
    steps.append(length_step(preset.length_limit, preset.reject_empty))
    if preset.near_duplicate is not None:
        steps.append(near_duplicate_step(preset.near_duplicate))
    steps.append(number_step(preset.number_threshold, preset.multiset))
    return steps


def read_usable_pairs(spark: SparkSession, tables_dir: str, max_pairs: int | None = None,
                      strict: bool = False) -> DataFrame:
    """Raw pairs of the corpora whose files are present (status ``ok`` or
    ``unequal``; only ``ok`` when ``strict``), first ``max_pairs`` raw line
    numbers of each."""
    t = Tables(spark, tables_dir)
    manifest, lines = t.manifest(), t.lines()
    usable = corpora.usable_manifest(manifest, corpora.validate_manifest(manifest, lines), strict)
    return corpora.read_corpora(usable, lines, max_pairs)


def judge_pairs(pairs: DataFrame, preset: Preset, scorer: langid.Scorer | None) -> DataFrame:
    """Clean raw pairs and run every gate of ``preset`` on every pair.
    Adds cleaned lengths, every metric, ``eval`` and the joint language
    probability when the language gate runs."""
    cleaned = clean_pairs(pairs, with_lengths=True, **preset.cleaning)
    steps = preset_steps(preset, scorer)
    if any(s.cross_row for s in steps):
        # A cross-row step reads the pairs in several stages: materialise the
        # cleaned pairs once and let it read them directly.  Every step runs
        # on every pair and none changes the texts, so the order of the
        # steps does not change any verdict.
        cleaned = cut_lineage(cleaned)
        steps = sorted(steps, key=lambda s: not s.cross_row)
    judged = audit_pairs(cleaned, steps)
    if preset.lang_threshold is not None:
        judged = judged.withColumn("lang_identify_prob", joint_language_confidence(judged))
    return judged


def write_judged(judged: DataFrame, columns: Sequence[str], out: str, accepted_only: bool = False,
                 export: bool = True) -> DataFrame:
    """Write ``columns`` of judged pairs to ``out/report`` and the texts of the
    accepted ones to ``out/export``, and return the written report."""
    keep = [*columns, "eval"] + (["dataset_id", "index", "text1", "text2"] if export else [])
    # Materialised before any filter on the verdict: a filter pushed below
    # the gates would copy their expressions and evaluate them twice.
    judged = cut_lineage(judged.select(*dict.fromkeys(keep)))
    accepted = judged.filter(F.col("eval"))
    write_report((accepted if accepted_only else judged).select(*columns), f"{out}/report")
    if export:
        write_pairs_text(accepted, f"{out}/export")
    return read_report(judged.sparkSession, f"{out}/report")


def curate_corpus(spark: SparkSession, tables_dir: str, preset: str | Preset = "production",
                  out_dir: str | None = None, max_pairs: int | None = None,
                  include_rejected: bool = False, strict: bool = False) -> DataFrame:
    """Run a curation preset end to end and return the written report.

    Writes ``<out_dir>/report`` (zstd Parquet, overwritten) and, for presets
    with an export, ``<out_dir>/export`` (text part files of the same
    accepted pairs).  Both come from one materialised judged table.
    ``include_rejected`` keeps rejected pairs in reports that otherwise hold
    accepted ones only; ``strict`` skips corpora whose files differ in
    length instead of truncating the longer file."""
    p = PRESETS[preset] if isinstance(preset, str) else preset
    out = out_dir or new_run_dir(spark, f"curate_{p.name}")
    scorer = fitted_scorer(spark, tables_dir) if p.lang_threshold is not None else None
    judged = judge_pairs(read_usable_pairs(spark, tables_dir, max_pairs, strict), p, scorer)
    return write_judged(judged, p.columns, out, p.accepted_only and not include_rejected, p.export)


def curate_corpus_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lean report of the pairs accepted by the production gates."""
    return curate_corpus(spark, tables_dir, "production")


def curate_corpus_full_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production gates, report with each side's probability and the metrics."""
    return curate_corpus(spark, tables_dir, "full_report")


def curate_corpus_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit gates on every pair; rejected pairs are kept."""
    return curate_corpus(spark, tables_dir, "audit")


def curate_corpus_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production gates with every correction on: digit runs and sentence gaps
    stay, pairs with a wordless side fail, repeated numbers count."""
    return curate_corpus(spark, tables_dir, "strict")


def curate_corpus_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit gates plus the shared near-duplicate index at 0.7."""
    return curate_corpus(spark, tables_dir, "dedup")


def curate_corpus_dedup_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate, length (<= 2.0) and number gates, no language gate."""
    return curate_corpus(spark, tables_dir, "dedup_exact")


def screen_pairs(spark: SparkSession, tables_dir: str, threshold: float = neardup.DEFAULT_THRESHOLD) -> DataFrame:
    """Short-circuit screening: length (<= 1.7), then the near-duplicate pair
    gate over the pairs still in, then numbers (> 0.75)."""
    steps = [
        length_step(PRODUCTION_LENGTH_LIMIT),
        near_duplicate_step(threshold),
        number_step(PRODUCTION_NUMBER_THRESHOLD),
    ]
    judged = screen_chain(load_clean_pairs(spark, tables_dir), steps)
    return judged.select("dataset_id", "index", "eval", "failed_step")


def write_pairs_text_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the cleaned pairs whose key an earlier report accepted, and
    return the written lines."""
    t = Tables(spark, tables_dir)
    keys = t.prior_report().filter(F.col("eval") == F.lit(True)).select("dataset_id", "index").distinct()
    pairs = load_clean_pairs(spark, tables_dir).join(keys, ["dataset_id", "index"], "left_semi")
    path = f"{out_dir or new_run_dir(spark, 'write_pairs_text')}/export"
    write_pairs_text(pairs, path)
    return spark.read.text(path).select(F.col("value").alias("line"))
