"""A user-defined step inside the curation chain.

``terminal_punctuation_step`` is an example of the extension point: a
vectorised Python function over both texts that returns a verdict and a
metric.  Pairs whose sides end differently (a question translated as a
statement, a cut-off sentence) are rejected.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from bitext.operators.pipeline import Step, audit_pairs, pandas_step
from bitext.plans.curate import length_step, number_step
from bitext.plans.pairs import PRODUCTION_LENGTH_LIMIT, PRODUCTION_NUMBER_THRESHOLD, load_clean_pairs

# Sentence-final marks compared between the two sides.
TERMINAL_MARKS = ".!?:;…"


def _terminal(s: str | None) -> str | None:
    if s is None:
        return None
    s = s.rstrip()
    return s[-1] if s and s[-1] in TERMINAL_MARKS else ""


def terminal_punctuation(text1: pd.Series, text2: pd.Series) -> pd.DataFrame:
    """Per pair: the final mark of each side (empty when none) and whether
    they agree; a null text never agrees."""
    e1 = text1.map(_terminal)
    e2 = text2.map(_terminal)
    agree = (e1 == e2) & e1.notna() & e2.notna()
    return pd.DataFrame({"passed": agree, "end_mark1": e1, "end_mark2": e2,
                         "end_agreement": agree.astype("float64")})


def terminal_punctuation_step() -> Step:
    schema = StructType([
        StructField("end_mark1", StringType()),
        StructField("end_mark2", StringType()),
        StructField("end_agreement", DoubleType()),
    ])
    return pandas_step("terminal_punctuation", terminal_punctuation, schema)


def custom_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production length and number gates with the example step between
    them, every step on every pair."""
    steps = [length_step(PRODUCTION_LENGTH_LIMIT), terminal_punctuation_step(),
             number_step(PRODUCTION_NUMBER_THRESHOLD)]
    judged = audit_pairs(load_clean_pairs(spark, tables_dir), steps)
    return judged.select(
        "dataset_id", "index", "eval", "end_mark1", "end_mark2", "end_agreement",
        "length_clash_diff_ratio", "number_clash_similarity",
    )
