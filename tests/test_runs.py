"""Runs from line files, with saved models and own steps, and grown exports."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bitext.plans import curate, export, pairs, reports, runs
from bitext.sources.export import parse_export_lines
from bitext.sources.linefiles import lines_of_blocks
from bitext.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def exported(spark, folder):
    lines = spark.read.text(f"{folder}/export").select(F.col("value").alias("line"))
    return {(r.dataset_id, r["index"]): (r.text1, r.text2) for r in parse_export_lines(lines)[0].collect()}


@pytest.mark.parametrize("range_bits", [0, 1, 12])
def test_lines_of_blocks(spark, monkeypatch, range_bits):
    monkeypatch.setattr("bitext.sources.linefiles.RANGE_BITS", range_bits)
    files = {  # made up for the test
        "a": ["one\r", "\ntwo", " goes", " on\r", "\r", "\n\n", "", "\nend"],
        "b": ["\n", "\n"], "c": ["x\r\n"], "d": ["\r", "", "\n", "tail\r"], "e": ["no end"],
    }
    blocks = spark.createDataFrame([(f, 3 * i, t) for f, parts in files.items() for i, t in enumerate(parts)], "file_path string, block_no long, text string")
    found = defaultdict(dict)
    for r in lines_of_blocks(blocks).collect():
        assert r.line_no not in found[r.file_path]
        found[r.file_path][r.line_no] = r.line
    for name, parts in files.items():
        lines = re.split("\r\n|\r|\n", "".join(parts))
        assert found[name] == dict(enumerate(lines if lines[-1] else lines[:-1]))


def test_delivered_files_hold_the_stored_lines(spark, tables):
    t = Tables(spark, tables)
    found = lines_of_blocks(t.line_files())
    stored = t.lines().join(found.select("file_path").distinct(), "file_path", "left_semi")
    bare = F.ltrim(F.col("line"), F.lit("﻿")).alias("line")
    found, stored = (df.select("file_path", "line_no", bare) for df in (found, stored))
    assert found.count() == stored.count() and found.exceptAll(stored).isEmpty()


def test_line_file_run_equals_table_run(spark, tables, tmp_path):
    rows = runs.curate_line_files(spark, tables, str(tmp_path)).filter("index > 0")
    known = curate.curate_corpus(spark, tables, "full_report", include_rejected=True)
    assert rows.count() > 0 and rows.exceptAll(known.select(*rows.columns)).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/missing").count() > 0


def test_saved_model_run(spark, tables, tmp_path):
    rows = runs.curate_with_saved_model(spark, tables, str(tmp_path)).collect()
    assert len(rows) == pairs.load_pairs(spark, tables).count()
    assert {(r.dataset_id, r["index"]) for r in rows if r.eval} == set(exported(spark, tmp_path))


def test_own_steps_run(spark, tmp_path):
    rows = [("a", 0, "x &amp;amp; y", "z"), ("a", 1, "x &amp;amp; y", "z"), ("a", 2, "same", "same"), ("a", 3, "", "")]
    raw = spark.createDataFrame(rows, "dataset_id string, index long, text1 string, text2 string")
    steps = [runs.clean_step(), runs.unescape_step(), runs.translated_step(), curate.exact_duplicate_step()]
    found = runs.curate_with_steps(raw, steps, str(tmp_path)).orderBy("index").collect()
    assert [tuple(r)[1:] for r in found] == [
        (0, True, 1, True, False), (1, False, 1, True, True), (2, False, 0, False, False), (3, True, 0, True, False)]
    assert exported(spark, tmp_path) == {("a", 0): ("x &amp; y", "z"), ("a", 3): ("", "")}


def test_strict_run_rejects_wordless_sides(spark, tables):
    strict = curate.curate_corpus_strict(spark, tables)
    assert strict.filter("eval and length_clash_diff_ratio = 0").isEmpty() and not strict.filter("eval").isEmpty()


def test_pairs_to_add(spark):
    columns = "dataset_id string, index long, text1 string, text2 string"
    old = spark.createDataFrame([("a", 1, "k", "k"), ("a", 2, "<b>t</b>", "u")], columns)
    new = spark.createDataFrame([("a", 1, "n", "n"), ("b", 1, "t", "u"), ("c", 2, "v", "w"), ("c", 1, "v", "w"), ("c", 3, "V", "w")], columns)
    assert sorted(map(tuple, runs.pairs_to_add(new, old).collect())) == [("c", 1, "v", "w"), ("c", 3, "V", "w")]


def test_extended_export_grows_once(spark, tables, tmp_path):
    old = Counter(r.line for r in Tables(spark, tables).export_lines().collect())
    new = runs.extend_text_export(spark, tables, str(tmp_path)).collect()
    grown = Counter(r.value for r in spark.read.text(f"{tmp_path}/export").collect())
    assert new and old <= grown and (grown - old).total() == len(new)
    assert {(r.dataset_id, r["index"]) for r in new} <= set(exported(spark, tmp_path))
    assert runs.extend_text_export(spark, tables, str(tmp_path)).collect() == []
    assert Counter(r.value for r in spark.read.text(f"{tmp_path}/export").collect()) == grown


def test_export_reconciled_with_report(spark, tables):
    accepted, seen = set(), set()
    for r in Tables(spark, tables).prior_report().collect():
        seen.add((r.dataset_id, r["index"]))
        if r.eval:
            accepted.add((r.dataset_id, r["index"]))
    lines = defaultdict(list)
    for r in export.read_pairs_text(spark, tables).collect():
        lines[r.dataset_id, r["index"]].append((r.text1, r.text2))
    expected = {}
    for key in accepted | set(lines):
        texts = lines.get(key, [])
        faults = [("missing", not texts), ("unreported", key not in seen), ("rejected", key not in accepted),
                  ("conflict", len(set(texts)) > 1), ("repeated", len(texts) > 1), ("ok", True)]
        expected[key] = (len(texts), len(set(texts)), next(name for name, holds in faults if holds))
    found = export.reconcile_export_with_report(spark, tables).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected and len(found) == len(expected)


def test_training_texts_follow_the_split(spark, tables, tmp_path):
    texts = export.write_training_texts(spark, tables, out_dir=str(tmp_path)).collect()
    labels = {(r.dataset_id, r["index"]): r.split for r in reports.split_train_val_test(spark, tables).collect()}
    assert texts and all(labels[r.dataset_id, r["index"]] == r.split for r in texts)
    assert max(Counter((r.dataset_id, r["index"]) for r in texts).values()) == 1
