"""Opt-in corrections: each changes only what it names, and defaults stay."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import apply_text
from bitext.functions import text as T
from bitext.functions.metrics import number_similarity
from bitext.operators.gates import length_ratio_gate
from bitext.sources import corpora


def test_protect_digits(spark):
    got = apply_text(spark, lambda c: T.collapse_char_runs(c, protect_digits=True), ["10000 soooo", "!!!!"])
    assert got == ["10000 so", "!"]


def test_keep_space(spark):
    got = apply_text(spark, lambda c: T.capitalize_sentences(c, keep_space=True), ["hello. world! ok", "a.b", "x. ¿qué?"])
    assert got == ["hello. World! Ok", "a.B", "x. ¿qué?"]


def test_reject_empty(spark):
    pairs = spark.createDataFrame([("", "one two"), ("a b", "c d")], "text1 string, text2 string")
    default = [r["length_passed"] for r in length_ratio_gate(pairs).collect()]
    strict = [r["length_passed"] for r in length_ratio_gate(pairs, reject_empty=True).collect()]
    assert default == [True, True] and strict == [False, True]


def test_multiset_numbers(spark):
    df = spark.createDataFrame([(["5", "5"], ["5", "5"]), (["1", "2", "3", "4"], ["1", "2", "3", "9"])],
                               "a array<string>, b array<string>")
    plain = [r[0] for r in df.select(number_similarity("a", "b")).collect()]
    multi = [r[0] for r in df.select(number_similarity("a", "b", multiset=True)).collect()]
    assert plain == [0.5, 0.75] and multi == [1.0, 0.75]


def test_strict_skips_unequal_corpora(spark, data_dir):
    t = f"{data_dir}/sf0.01"
    manifest = spark.read.parquet(f"{t}/corpus_manifest.parquet")
    lines = spark.read.parquet(f"{t}/corpus_lines.parquet")
    v = corpora.validate_manifest(manifest, lines)
    loose = {r[0] for r in corpora.usable_manifest(manifest, v).select("dataset_id").collect()}
    strict = {r[0] for r in corpora.usable_manifest(manifest, v, strict=True).select("dataset_id").collect()}
    unequal = {r[0] for r in v.filter(F.col("status") == "unequal").collect()}
    assert strict == loose - unequal and unequal
