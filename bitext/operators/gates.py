"""Gates: each adds metric and verdict columns and keeps every row.

Filtering is a separate step (``filter_by_verdict``), so one judged table can
feed reports of accepted and rejected pairs alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bitext.functions.metrics import extract_numbers, length_ratio, number_similarity, word_count


def word_counts(pairs: DataFrame) -> DataFrame:
    """``words1``/``words2``: words on each side as the length gate counts them."""
    return pairs.withColumns({"words1": word_count("text1"), "words2": word_count("text2")})


def length_ratio_gate(pairs: DataFrame, limit: float = 1.7, verdict: str = "length_passed",
                      reject_empty: bool = False) -> DataFrame:
    """``length_clash_diff_ratio`` = larger word count / smaller (0.0 when a
    side has no words); passes when the ratio is at most ``limit``.  A side
    without words passes unless ``reject_empty``."""
    # Columns of their own, so that the words of a text are counted once.
    out = pairs.withColumns({"_words1": word_count("text1"), "_words2": word_count("text2")})
    out = out.withColumn("length_clash_diff_ratio", length_ratio("_words1", "_words2"))
    ok = F.col("length_clash_diff_ratio") <= F.lit(float(limit))
    if reject_empty:
        ok = ok & (F.least("_words1", "_words2") > 0)
    return out.withColumn(verdict, ok).drop("_words1", "_words2")


def number_lists(pairs: DataFrame) -> DataFrame:
    """``numbers1``/``numbers2``: digit runs of each side, in order, as strings."""
    return pairs.withColumns({"numbers1": extract_numbers("text1"), "numbers2": extract_numbers("text2")})


def number_agreement_gate(
    pairs: DataFrame, threshold: float = 0.75, verdict: str = "numbers_passed", keep_lists: bool = False,
    multiset: bool = False,
) -> DataFrame:
    """``number_clash_similarity`` = distinct shared digit runs / longer list;
    1.0 and a pass when either side has none; otherwise passes when the
    similarity is strictly above ``threshold``.  ``multiset`` counts repeated
    runs as often as both sides hold them."""
    out = number_lists(pairs)
    out = out.withColumn("number_clash_similarity", number_similarity("numbers1", "numbers2", multiset))
    empty = (F.size("numbers1") == 0) | (F.size("numbers2") == 0)
    out = out.withColumn(verdict, empty | (F.col("number_clash_similarity") > F.lit(float(threshold))))
    return out if keep_lists else out.drop("numbers1", "numbers2")


def joint_language_confidence(report: DataFrame) -> Column:
    """Pair language score: product of the two sides' probabilities."""
    return F.col("lang_identify_prob1") * F.col("lang_identify_prob2")


def all_passed(*verdicts: str) -> Column:
    """AND of verdict columns; a null verdict counts as a failure."""
    out = F.lit(True)
    for v in verdicts:
        out = out & F.coalesce(F.col(v), F.lit(False))
    return out
