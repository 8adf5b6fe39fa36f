"""Jobs over the pair table: build, clean, measure and count pairs.

Each job takes a Spark session and a workspace folder holding the input tables
(see ``bitext.sources.tables``) and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.functions.metrics import char_length
from bitext.operators.clean import clean_pairs, pair_sides
from bitext.operators.dedup import mark_exact_duplicates
from bitext.operators.gates import (
    all_passed,
    length_ratio_gate,
    number_agreement_gate,
    word_counts,
)
from bitext.operators.quantiles import exact_quantiles
from bitext.sources import corpora
from bitext.sources.tables import Tables

# Thresholds of the production screen (language 0.3, words 1.7, numbers 0.75).
PRODUCTION_LENGTH_LIMIT = 1.7
PRODUCTION_NUMBER_THRESHOLD = 0.75


def load_pairs(spark: SparkSession, tables_dir: str, max_index: int | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return corpora.read_corpora(t.manifest(), t.lines(), max_index)


def load_clean_pairs(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return clean_pairs(load_pairs(spark, tables_dir), **kw)


def screened_pairs(spark: SparkSession, tables_dir: str, length_limit: float = PRODUCTION_LENGTH_LIMIT,
                   number_threshold: float = PRODUCTION_NUMBER_THRESHOLD) -> DataFrame:
    """Cleaned pairs judged by the length and number gates (every gate on
    every pair)."""
    pairs = load_clean_pairs(spark, tables_dir)
    pairs = length_ratio_gate(pairs, length_limit)
    return number_agreement_gate(pairs, number_threshold)


def read_corpora(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw pair table with lineage and expected languages."""
    return load_pairs(spark, tables_dir)


def cap_per_corpus(spark: SparkSession, tables_dir: str, n: int | None = 25_000_000) -> DataFrame:
    """The first ``n`` raw pairs of each corpus (``index < n``), before any
    gate; ``None`` keeps all.  The cap is pushed below the pair join."""
    pairs = load_pairs(spark, tables_dir, max_index=n)
    return pairs.select("dataset_id", "index", "text1", "text2")


def clean_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned pairs with their lengths in code points."""
    pairs = load_clean_pairs(spark, tables_dir, with_lengths=True)
    return pairs.select("dataset_id", "index", "text1", "text2", "len_text1", "len_text2")


def word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of both cleaned sides, as the length gate sees them."""
    return word_counts(load_clean_pairs(spark, tables_dir)).select("dataset_id", "index", "words1", "words2")


def length_ratio_gate_job(spark: SparkSession, tables_dir: str, limit: float = PRODUCTION_LENGTH_LIMIT) -> DataFrame:
    """Length ratio and verdict for every pair."""
    out = length_ratio_gate(load_clean_pairs(spark, tables_dir), limit, verdict="passed")
    return out.select("dataset_id", "index", "length_clash_diff_ratio", "passed")


def extract_numbers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digit runs of both cleaned sides."""
    from bitext.operators.gates import number_lists

    return number_lists(load_clean_pairs(spark, tables_dir)).select("dataset_id", "index", "numbers1", "numbers2")


def number_agreement_gate_job(
    spark: SparkSession, tables_dir: str, threshold: float = PRODUCTION_NUMBER_THRESHOLD
) -> DataFrame:
    """Number similarity and verdict for every pair."""
    out = number_agreement_gate(load_clean_pairs(spark, tables_dir), threshold, verdict="passed")
    return out.select("dataset_id", "index", "number_clash_similarity", "passed")


def number_mismatch_examples(
    spark: SparkSession, tables_dir: str, threshold: float = PRODUCTION_NUMBER_THRESHOLD
) -> DataFrame:
    """Pairs failing the number gate, with both digit-run lists and texts."""
    out = number_agreement_gate(load_clean_pairs(spark, tables_dir), threshold, verdict="passed", keep_lists=True)
    return out.filter(~F.col("passed")).select(
        "dataset_id", "index", "numbers1", "numbers2", "number_clash_similarity", "text1", "text2"
    )


def survivors_per_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus: matched pairs, and pairs surviving cleaning plus the length
    (<= 1.7) and number (> 0.75) gates."""
    judged = screened_pairs(spark, tables_dir)
    return judged.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(all_passed("length_passed", "numbers_passed")).alias("survivors"),
    )


def rejection_reasons_per_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus: pairs failing the length gate, the number gate, both, and
    pairs passing both."""
    judged = screened_pairs(spark, tables_dir)
    lf, nf = ~F.col("length_passed"), ~F.col("numbers_passed")
    return judged.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(lf).alias("length_fail"),
        F.count_if(nf).alias("number_fail"),
        F.count_if(lf & nf).alias("both_fail"),
        F.count_if(~lf & ~nf).alias("passed"),
    )


def untranslated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose cleaned target is an exact, non-empty copy of the source."""
    pairs = load_clean_pairs(spark, tables_dir)
    copies = (F.col("text1") == F.col("text2")) & (F.length("text1") > 0)
    # Not a filter: the optimizer would move the comparison into the join of both
    # sides and clean every text again for the exchange, the sort and the join.
    return pairs.select("dataset_id", "index", F.explode(F.when(copies, F.array("text1"))).alias("text1"))


def untranslated_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus: pairs, untranslated copies, and their share."""
    pairs = load_clean_pairs(spark, tables_dir)
    copies = (F.col("text1") == F.col("text2")) & (F.length("text1") > 0)
    agg = pairs.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("pairs"), F.count_if(copies).alias("copies"))
    return agg.withColumn("share", F.col("copies") / F.col("pairs"))


def mark_exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose cleaned source and target both repeat an earlier pair
    (ordered by ``(dataset_id, index)``, across corpora)."""
    pairs = load_clean_pairs(spark, tables_dir)
    marked = mark_exact_duplicates(pairs, ["text1", "text2"], ["dataset_id", "index"])
    return marked.select("dataset_id", "index", "exact_duplicate_seen", (~F.col("exact_duplicate_seen")).alias("passed"))


def length_profile_per_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus and side: count, mean, extremes and interpolated quartiles of
    the cleaned length in code points."""
    sides = pair_sides(load_clean_pairs(spark, tables_dir)).withColumn("value", char_length("text"))
    sides = sides.select("dataset_id", "side", "value")
    stats = sides.groupBy("dataset_id", "side").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(sides, ["dataset_id", "side"], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return stats.join(q, ["dataset_id", "side"], "left").select(
        "dataset_id", "side", "count", "mean", "min", "max", "q1", "median", "q3"
    )


def validate_manifest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per manifest row: line counts, status, language check and BOM flag.
    Corpora that are not ``ok`` are also written to a quarantine table under
    ``out_dir``; curation reads only ``ok`` and ``unequal`` corpora."""
    from bitext.session import new_run_dir
    from bitext.sources.reports import read_report, write_report

    t = Tables(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "validate_manifest")
    write_report(corpora.validate_manifest(t.manifest(), t.lines()), f"{out}/validation")
    validation = read_report(spark, f"{out}/validation")
    write_report(corpora.quarantined_corpora(validation), f"{out}/quarantine")
    return validation


def first_pairs(spark: SparkSession, tables_dir: str, n: int = 10_000) -> DataFrame:
    """Preview: the first ``n`` raw pairs in (dataset_id, index) order, a
    bounded top-k rather than a full sort."""
    from bitext.operators.sampling import first_rows

    return first_rows(load_pairs(spark, tables_dir).select("dataset_id", "index", "text1", "text2"), n)
