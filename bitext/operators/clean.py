"""Cleaning of pair tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitext.functions.metrics import char_length
from bitext.functions.text import clean_text, strip_text
from bitext.functions.unicode import normalize_unicode


def clean_pairs(
    pairs: DataFrame,
    *,
    form: str = "NFC",
    keep_raw: bool = False,
    with_lengths: bool = False,
    **flags: bool,
) -> DataFrame:
    """Clean ``text1`` and ``text2`` as curation does: strip once, the four
    cleaners (each switchable through ``flags``), then Unicode normalisation
    (``curation_clean``).

    Never drops a pair; an empty line gives an empty text.  ``keep_raw`` keeps
    the stored lines as ``raw_text1``/``raw_text2``; ``with_lengths`` adds the
    cleaned lengths in code points as ``len_text1``/``len_text2``."""
    out = pairs
    if keep_raw:
        out = out.withColumns({"raw_text1": F.col("text1"), "raw_text2": F.col("text2")})
    # Two projections: the regular expressions run once per text, and the
    # normal-form step (a Python function) reads their result as a column
    # instead of re-evaluating them around the Python call.
    out = out.withColumns(
        {
            "text1": clean_text(strip_text("text1"), **flags),
            "text2": clean_text(strip_text("text2"), **flags),
        }
    )
    out = out.withColumns({"text1": normalize_unicode("text1", form), "text2": normalize_unicode("text2", form)})
    if with_lengths:
        out = out.withColumns({"len_text1": char_length("text1"), "len_text2": char_length("text2")})
    return out


def pair_sides(pairs: DataFrame, keep: tuple[str, ...] = ("dataset_id", "index")) -> DataFrame:
    """One row per side of each pair: ``side`` (1 source, 2 target), ``text``
    and ``expected_lang`` when the pair table carries expected languages.
    A projection, no shuffle."""
    has_lang = "expected_lang1" in pairs.columns
    fields = [F.lit(1).alias("side"), F.col("text1").alias("text")]
    fields2 = [F.lit(2).alias("side"), F.col("text2").alias("text")]
    if has_lang:
        fields.append(F.col("expected_lang1").alias("expected_lang"))
        fields2.append(F.col("expected_lang2").alias("expected_lang"))
    sides = F.explode(F.array(F.struct(*fields), F.struct(*fields2))).alias("s")
    return pairs.select(*keep, sides).select(*keep, "s.*")
