"""Text transforms: the documented edge cases, and agreement with plain
Python statements of each rule on every line of the test tables."""

from __future__ import annotations

import duckdb
import pytest

import model
from helpers import apply_text
from bitext.functions import metrics as M
from bitext.functions import text as T
from bitext.functions.unicode import normalize_unicode


def test_strip_text(spark):
    assert apply_text(spark, T.strip_text, ["\ta\xa0 ", "　x y\x1f", "﻿a ", None]) == ["a", "x y", "﻿a", None]


def test_strip_tags(spark):
    got = apply_text(spark, T.strip_tags, ["<b>Hi</b>", "a<br>b", "a < 5 and b > 3", "<>", "&amp;"])
    assert got == ["Hi", "ab", "a  3", "<>", "&amp;"]


def test_collapse_char_runs(spark):
    got = apply_text(spark, T.collapse_char_runs, ["soooo", "10000", "wait....", "sooo", "1000", "a\n\n\n\nb", "aAAA"])
    assert got == ["so", "10", "wait.", "sooo", "1000", "a\n\n\n\nb", "aAAA"]


def test_collapse_word_runs(spark):
    got = apply_text(spark, T.collapse_word_runs,
                     ["the the the cat", "não não sei", "1 1 2", "The the", "the theory", "bathe the", "the  the"])
    assert got == ["the cat", "não sei", "1 2", "The the", "the theory", "bathe the", "the  the"]


def test_capitalize_sentences(spark):
    got = apply_text(spark, T.capitalize_sentences,
                     ["hello. world! ok", "www.example.com", "3. 5 mg", "a. ßx", "x. ¿qué?", "Already."])
    assert got == ["hello.World!Ok", "www.Example.Com", "3.5 mg", "a.SSx", "x. ¿qué?", "Already."]


def test_clean_text_flags(spark):
    s = "<p>soooo the the end. next</p>"
    assert apply_text(spark, T.clean_text, [s]) == ["so the end.Next"]
    off = lambda c: T.clean_text(c, tags=False, char_runs=False, word_runs=False, capitalize=False)
    assert apply_text(spark, off, [s]) == [s]


def test_normalize_unicode(spark):
    assert apply_text(spark, lambda c: normalize_unicode(c, "NFC"), ["é", "ﬁ", "plain", None]) == [
        "\xe9", "ﬁ", "plain", None]
    assert apply_text(spark, lambda c: normalize_unicode(c, "NFKC"), ["ﬁ"]) == ["fi"]
    assert apply_text(spark, lambda c: normalize_unicode(c, "NFD"), ["\xe9"]) == ["é"]
    with pytest.raises(ValueError):
        normalize_unicode("s", "NFX")


def test_dedup_key(spark):
    assert apply_text(spark, T.dedup_key, [" Hello, World! ", "hi !"]) == ["hello world", "hi "]


def test_flatten_lines(spark):
    assert apply_text(spark, T.flatten_lines, ["a\r\nb", "a\tb"]) == ["a  b", "a b"]


def test_word_count_and_numbers(spark):
    assert apply_text(spark, lambda c: M.word_count(c).cast("string"),
                      ["", "!!!", "it's well-known", "a - b", "hello.World"]) == ["0", "0", "2", "2", "1"]
    got = apply_text(spark, lambda c: M.extract_numbers(c).cast("string"), ["1,000.50", "-5 07", "٣ x²"])
    assert got == ["[1, 000, 50]", "[5, 07]", "[٣]"]


RULES = {
    "strip_text": (T.strip_text, model.strip_text),
    "strip_tags": (T.strip_tags, model.strip_tags),
    "collapse_char_runs": (T.collapse_char_runs, model.collapse_char_runs),
    "collapse_word_runs": (T.collapse_word_runs, model.collapse_word_runs),
    "capitalize_sentences": (T.capitalize_sentences, model.capitalize_sentences),
    "dedup_key": (T.dedup_key, model.dedup_key),
    "curation_clean": (T.curation_clean, model.clean),
}


@pytest.mark.parametrize("rule", sorted(RULES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rules_match_python_on_every_line(spark, data_dir, rule, folder):
    lines = [r[0] for r in duckdb.sql(
        f"SELECT line FROM '{data_dir}/{folder}/corpus_lines.parquet' ORDER BY file_path, line_no").fetchall()]
    spark_fn, py_fn = RULES[rule]
    got = apply_text(spark, spark_fn, lines)
    want = [py_fn(s) for s in lines]
    bad = [(s, g, w) for s, g, w in zip(lines, got, want) if g != w]
    # Python knows a few thousand newer word characters than the JVM; none
    # should matter for these tables.
    assert not bad[:5]
