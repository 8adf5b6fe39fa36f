"""Numbered line files and the text export: round trips through fresh
folders, with many blocks, odd terminators and unparsable lines."""

from __future__ import annotations

import os
import tempfile

import pytest

from bitext.sources import corpora
from bitext.sources.export import parse_export_lines, read_pairs_text, write_pairs_text
from bitext.sources.linefiles import read_numbered_lines


def _write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_numbering_with_many_blocks(spark):
    folder = tempfile.mkdtemp(prefix="run-lines-")
    lines_a = [f"line {i} " + "x" * (i % 37) for i in range(3000)]
    lines_a[5] = ""
    _write(folder, "a.txt", ("\n".join(lines_a) + "\n").encode())
    _write(folder, "b.txt", b"first\r\nsecond\rthird\n\nfifth")
    _write(folder, "c.txt", "﻿bom line\nnext\n".encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_numbered_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r["file_path"]), {})[r["index"]] = r["value"]
    assert by_file["a.txt"] == dict(enumerate(lines_a))
    assert by_file["b.txt"] == dict(enumerate(["first", "second", "third", "", "fifth"]))
    assert by_file["c.txt"] == {0: "bom line", 1: "next"}


def test_invalid_utf8_raises(spark):
    folder = tempfile.mkdtemp(prefix="run-lines-")
    _write(folder, "bad.txt", b"ok\n\xff\xfe broken\n")
    with pytest.raises(Exception):
        read_numbered_lines(spark, folder).collect()


def test_export_round_trip(spark):
    # Texts are made up for the test, with delimiters and line breaks inside.
    pairs = spark.createDataFrame(
        [("d1", 0, "Hello\tthere", "Hola<SEP>alli"), ("d1", 7, "a\r\nb", ""), ("d2", 3, "x", "y")],
        "dataset_id string, index long, text1 string, text2 string",
    )
    folder = tempfile.mkdtemp(prefix="run-export-") + "/export"
    write_pairs_text(pairs, folder)
    raw = spark.read.text(folder).collect()
    assert all(not r[0].startswith("dataset_id<SEP>index") for r in raw)
    good, bad = read_pairs_text(spark, folder)
    got = {(r["dataset_id"], r["index"], r["text1"], r["text2"]) for r in good.collect()}
    assert got == {("d1", 0, "Hello there", "Hola<SEP>alli"), ("d1", 7, "a  b", ""), ("d2", 3, "x", "y")}
    assert bad.count() == 0


def test_parse_sets_aside_bad_lines(spark):
    # Lines made up for the test: a header, a good line, lines missing a
    # delimiter, a non-numeric index and an empty line.
    lines = spark.createDataFrame(
        [
            ("f", 0, "dataset_id<SEP>index<SEP>text1<SEP>text2"),
            ("f", 1, "d<SEP>1<METADATA>a<SEP>b<SEP>c"),
            ("f", 2, "d<SEP>2 a<SEP>b"),
            ("f", 3, "d<SEP>x<METADATA>a<SEP>b"),
            ("f", 4, "d<SEP>4<METADATA>cut short"),
            ("f", 5, ""),
            ("f", 6, "d<SEP>9223372036854775807<METADATA>a<SEP>b"),
            ("f", 7, "d<SEP>9223372036854775808<METADATA>a<SEP>b"),
        ],
        "file_name string, line_no long, line string",
    )
    good, bad = parse_export_lines(lines)
    assert [tuple(r[:4]) for r in good.collect()] == [("d", 1, "a", "b<SEP>c"), ("d", 2**63 - 1, "a", "b")]
    assert sorted(r["line_no"] for r in bad.collect()) == [2, 3, 4, 7]


def test_pairs_truncate_unequal_files(spark):
    manifest = spark.createDataFrame(
        [("c", "/p/", "s.en", "s.es", "en", "es")],
        "dataset_id string, path string, src_file string, tgt_file string, src_lang string, tgt_lang string",
    )
    rows = [("/p/s.en", i, f"e{i}" if i != 1 else "") for i in range(5)]
    rows += [("/p/s.es", i, f"s{i}" if i != 1 else "") for i in range(3)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    got = corpora.read_corpora(manifest, lines).orderBy("index").collect()
    assert [r["index"] for r in got] == [0, 1, 2]
    assert got[1]["text1"] == "" and got[1]["expected_lang2"] == "es"
    capped = corpora.read_corpora(manifest, lines, max_index=2).count()
    assert capped == 2


def test_validate_manifest_statuses(spark, data_dir):
    t = f"{data_dir}/sf0.01"
    v = corpora.validate_manifest(spark.read.parquet(f"{t}/corpus_manifest.parquet"),
                                  spark.read.parquet(f"{t}/corpus_lines.parquet"))
    status = {r["dataset_id"]: r["status"] for r in v.collect()}
    assert status["scijour_en_pt_missing"] == "missing"
    assert "unequal" in status.values() and "ok" in status.values()
