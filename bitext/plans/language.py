"""Language identification jobs: fit a scorer from labelled sentences, measure
it on held-out sentences, and label the cleaned sides of every pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.operators import langid
from bitext.operators.clean import pair_sides
from bitext.plans.pairs import load_clean_pairs
from bitext.session import cut_lineage, new_run_dir
from bitext.sources.reports import read_report, write_report
from bitext.sources.tables import Tables

# Probability thresholds of the language gate in the production and audit jobs.
PRODUCTION_LANG_THRESHOLD = 0.3
AUDIT_LANG_THRESHOLD = 0.75


def fit_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model table fitted on the training part of ``lang_samples`` (every
    labelled sample outside the held-out bucket), materialised once."""
    samples = Tables(spark, tables_dir).lang_samples()
    return cut_lineage(langid.fit(langid.training_rows(samples)))


def fitted_scorer(spark: SparkSession, tables_dir: str) -> langid.Scorer:
    return langid.Scorer.from_model(fit_model(spark, tables_dir))


def lang_fit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the scorer, write the model table and its held-out accuracy per
    label next to it, and return the model rows ``(lang, feature, weight)``."""
    model = fit_model(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "lang_fit")
    write_report(model, f"{out}/model")
    scorer = langid.Scorer.from_model(read_report(spark, f"{out}/model"))
    write_report(langid.evaluate(scorer, Tables(spark, tables_dir).lang_samples()), f"{out}/accuracy")
    return read_report(spark, f"{out}/model")


def lang_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per true label of the held-out bucket: rows, correct top labels and
    accuracy of a scorer fitted on the rest."""
    scorer = fitted_scorer(spark, tables_dir)
    return langid.evaluate(scorer, Tables(spark, tables_dir).lang_samples())


def scored_sides(spark: SparkSession, tables_dir: str, scorer: langid.Scorer | None = None,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per pair side with its top label and probability."""
    scorer = scorer or fitted_scorer(spark, tables_dir)
    sides = pair_sides(load_clean_pairs(spark, tables_dir))
    return langid.score_texts(scorer, sides, ["dataset_id", "index", "side"], carry=carry)


def identify_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top label and probability of each cleaned side of every pair."""
    return scored_sides(spark, tables_dir).select("dataset_id", "index", "side", "label", "prob")


def language_gate(spark: SparkSession, tables_dir: str, threshold: float = PRODUCTION_LANG_THRESHOLD) -> DataFrame:
    """Both sides' probabilities and whether both sides are confidently in
    their expected languages."""
    scorer = fitted_scorer(spark, tables_dir)
    scored = langid.score_pairs(scorer, load_clean_pairs(spark, tables_dir))
    judged = langid.language_gate(scored, threshold, verdict="passed")
    return judged.select("dataset_id", "index", "lang_identify_prob1", "lang_identify_prob2", "passed")


def language_confusion_per_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus, side and found label: pairs, next to the expected language."""
    scored = scored_sides(spark, tables_dir, carry=("expected_lang",))
    return scored.groupBy("dataset_id", "side", "label", F.lower("expected_lang").alias("expected")).agg(
        F.count(F.lit(1)).alias("pairs")
    ).select("dataset_id", "side", "label", "expected", "pairs")
