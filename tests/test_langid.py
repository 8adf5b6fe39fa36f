"""Language identification: held-out accuracy, probabilities and the gate."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from bitext.operators import langid
from bitext.plans import language
from bitext.sources.tables import Tables


@pytest.fixture(scope="module")
def scorer(spark, data_dir):
    return language.fitted_scorer(spark, f"{data_dir}/sf0.01")


def test_heldout_accuracy(spark, data_dir, scorer):
    ev = langid.evaluate(scorer, Tables(spark, f"{data_dir}/sf0.01").lang_samples()).collect()
    n = sum(r["n"] for r in ev)
    correct = sum(r["correct"] for r in ev)
    assert len(ev) == 11 and correct / n >= 0.90


def test_probabilities_and_unknown(spark, scorer):
    df = spark.createDataFrame([(0, "The house is big and the garden is green."), (1, ""), (2, None)],
                               "id long, text string")
    got = {r["id"]: r for r in langid.score_texts(scorer, df, ["id"]).collect()}
    assert got[0]["label"] == "en" and 0.0 < got[0]["prob"] <= 1.0
    assert (got[1]["label"], got[1]["prob"]) == ("und", 0.0)
    assert (got[2]["label"], got[2]["prob"]) == ("und", 0.0)


def test_gate_cases(spark):
    scored = spark.createDataFrame(
        [(0, "en", 0.3, "EN", "es", 0.9, "es"), (1, "en", 0.9, "EN", "es", 0.9, "ES"), (2, "pt", 0.99, "en", "es", 0.9, "es")],
        "index long, label1 string, lang_identify_prob1 double, expected_lang1 string, "
        "label2 string, lang_identify_prob2 double, expected_lang2 string",
    )
    got = {r["index"]: r["language_passed"] for r in langid.language_gate(scored, 0.3).collect()}
    assert got == {0: False, 1: True, 2: False}


def test_source_sides_are_english(spark, data_dir, scorer):
    sides = language.scored_sides(spark, f"{data_dir}/sf0.01", scorer, carry=("text",))
    src = sides.filter((F.col("side") == 1) & (F.size(F.split(F.trim("text"), " +")) >= 3))
    share = src.filter(F.col("label") == "en").count() / src.count()
    assert share >= 0.95


def test_own_model_through_the_gate(spark):
    # A stand-in model made up for the test: English when "the" occurs.
    def load():
        def model(texts):
            labels = ["en" if " the " in f" {t} " else "es" for t in texts]
            return labels, [0.9 if lab == "en" else 0.8 for lab in labels]
        return model

    pairs = spark.createDataFrame(
        [(0, "the cat", "el gato", "EN", "es"), (1, "el gato", "el perro", "en", "es"), (2, None, "x", "en", "es")],
        "index long, text1 string, text2 string, expected_lang1 string, expected_lang2 string",
    )
    scored = langid.score_pairs_with(langid.model_scorer(load), pairs)
    got = {r["index"]: r for r in langid.language_gate(scored, 0.75).collect()}
    assert got[0]["language_passed"] and got[0]["lang_identify_prob1"] == 0.9
    assert not got[1]["language_passed"] and got[1]["label1"] == "es"
    assert got[2]["label1"] == "es"


def test_fit_extracts_ngrams_once(spark, tmp_path):
    rows = spark.createDataFrame([("the cat", "en"), ("el gato", "es"), ("", "en"), (None, "es")], "text string, lang string")
    rows.write.parquet(f"{tmp_path}/samples")
    model = langid.fit(spark.read.parquet(f"{tmp_path}/samples"))
    model.collect()
    ran = model._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("regexp_extract_all(") == len(langid.NGRAM_SIZES)


def test_scoring_needs_little_memory_besides_the_texts():
    weights, known = np.ones((langid.BUCKETS, 20)), np.ones(langid.BUCKETS, bool)
    tracemalloc.start()
    sums, counts = langid._sums(["abc" * 40_000], weights, known)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts[0] == sums[0, 0] == 3 * 120_000 - 3
    assert peak < 6_000_000


def test_buckets_of_a_model_equal_those_of_single_ngrams():
    grams = ["a", "bc", "\u00e9 x", "\U0001f600", "abc", " b"]
    assert langid._buckets(grams).tolist() == [int(langid.bucket_of(langid._codes(g), len(g))[0]) for g in grams]
    assert langid._buckets([]).tolist() == []
