"""Jobs over raw corpus lines: one text transform per job, plus line
statistics used to size and judge corpora before curation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.functions import text as T
from bitext.functions.unicode import normalize_unicode
from bitext.sources.tables import Tables


def _per_line(spark: SparkSession, tables_dir: str, fn) -> DataFrame:
    lines = Tables(spark, tables_dir).lines()
    return lines.select("file_path", "line_no", fn(F.col("line")).alias("value"))


def strip_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line without leading and trailing white space."""
    return _per_line(spark, tables_dir, T.strip_text)


def strip_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with markup tags deleted."""
    return _per_line(spark, tables_dir, T.strip_tags)


def collapse_char_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with runs of four or more equal characters shortened to one."""
    return _per_line(spark, tables_dir, T.collapse_char_runs)


def collapse_word_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with immediately repeated words collapsed."""
    return _per_line(spark, tables_dir, T.collapse_word_runs)


def capitalize_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with sentence starts upper-cased and glued to the
    preceding punctuation."""
    return _per_line(spark, tables_dir, T.capitalize_sentences)


def clean_text(spark: SparkSession, tables_dir: str, *, tags: bool = True, char_runs: bool = True,
               word_runs: bool = True, capitalize: bool = True) -> DataFrame:
    """Every line through the four switchable cleaners (no strip here)."""
    flags = dict(tags=tags, char_runs=char_runs, word_runs=word_runs, capitalize=capitalize)
    return _per_line(spark, tables_dir, lambda c: T.clean_text(c, **flags))


def normalize_unicode_job(spark: SparkSession, tables_dir: str, form: str = "NFC") -> DataFrame:
    """Every line in Unicode normal form ``form``."""
    return _per_line(spark, tables_dir, lambda c: normalize_unicode(c, form))


def dedup_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's normalised near-duplicate comparison text."""
    return _per_line(spark, tables_dir, T.dedup_key)


def flatten_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with LF, CR and tab turned into spaces."""
    return _per_line(spark, tables_dir, T.flatten_lines)


def _changed(new: Column, old: Column) -> Column:
    return F.count_if(~new.eqNullSafe(old))


def cleaner_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: how many lines stripping changes, how many lines each
    cleaning rule would change on its own (applied to the stripped line), and
    how many lines are empty after stripping."""
    lines = Tables(spark, tables_dir).lines()
    s = lines.select("file_path", "line", T.strip_text("line").alias("s"))
    s = s.withColumn("nfc", normalize_unicode("s", "NFC"))
    c = F.col("s")
    return s.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        _changed(c, F.col("line")).alias("stripped"),
        _changed(T.strip_tags(c), c).alias("tags"),
        _changed(T.collapse_char_runs(c), c).alias("char_runs"),
        _changed(T.collapse_word_runs(c), c).alias("word_runs"),
        _changed(T.capitalize_sentences(c), c).alias("capitalized"),
        _changed(F.col("nfc"), c).alias("nfc"),
        F.count_if(F.length(c) == 0).alias("empty"),
    )


def top_repeated_lines(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` stripped, non-empty lines occurring most often across all
    files (ties by text), with their occurrence and file counts.

    Counting is two-level, per (text, file) then per text, so every stage
    aggregates partially before its shuffle; a boilerplate line held by a
    third of all rows never gathers in one task."""
    lines = Tables(spark, tables_dir).lines()
    s = lines.select("file_path", T.strip_text("line").alias("text")).filter(F.length("text") > 0)
    per_file = s.groupBy("text", "file_path").agg(F.count(F.lit(1)).alias("n"))
    per_text = per_file.groupBy("text").agg(
        F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("files")
    )
    return per_text.orderBy(F.desc("occurrences"), F.asc("text")).limit(k)


def approx_distinct_lines(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per file: exact line count and a HyperLogLog++ estimate of distinct
    stripped lines (relative standard deviation ``rsd``), capped at the line
    count."""
    lines = Tables(spark, tables_dir).lines()
    s = lines.select("file_path", T.strip_text("line").alias("text"))
    agg = s.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("text", rsd).alias("est")
    )
    return agg.select("file_path", "lines", F.least("est", "lines").cast("long").alias("distinct_estimate"))
