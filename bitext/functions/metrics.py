"""Per-pair metrics used by the gates, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bitext.functions.patterns import DIGIT, TOKEN

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def char_length(c: ColumnOrName) -> Column:
    """Length in code points, as a long."""
    return F.length(_col(c)).cast("long")


def word_count(c: ColumnOrName) -> Column:
    """Words as the length gate counts them: white-space delimited tokens that are
    not punctuation alone (so ``well-known`` is one word and a lone dash none)."""
    return F.regexp_count(_col(c), F.lit(TOKEN)).cast("long")


def extract_numbers(c: ColumnOrName) -> Column:
    """Maximal runs of decimal digits, in text order, as strings (``07`` is not
    ``7``; signs, separators and decimals are not part of a number)."""
    return F.regexp_extract_all(_col(c), F.lit(f"{DIGIT}+"), 0)


def length_ratio(words1: ColumnOrName, words2: ColumnOrName) -> Column:
    """Larger word count over the smaller one; 0.0 when either side has none."""
    a, b = _col(words1), _col(words2)
    return F.when(F.least(a, b) == 0, F.lit(0.0)).otherwise(
        F.greatest(a, b).cast("double") / F.least(a, b).cast("double")
    )


def number_similarity(numbers1: ColumnOrName, numbers2: ColumnOrName, multiset: bool = False) -> Column:
    """Distinct digit runs found on both sides over the length of the longer
    list; 1.0 when either side has no digit run.  With ``multiset`` a run
    repeated on both sides counts as often as it occurs on both, so
    identical sides always score 1.0."""
    a, b = _col(numbers1), _col(numbers2)
    if multiset:
        def both(acc: Column, v: Column) -> Column:
            return acc + F.least(F.size(F.filter(a, lambda x: x == v)), F.size(F.filter(b, lambda y: y == v)))

        shared = F.aggregate(F.array_intersect(a, b), F.lit(0), both)
    else:
        shared = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) | (F.size(b) == 0), F.lit(1.0)).otherwise(
        shared.cast("double") / F.greatest(F.size(a), F.size(b)).cast("double")
    )
