"""The index of line files, and lines fetched through it."""

import random

from bitext.plans import review
from bitext.sources import lineindex
from bitext.sources.linefiles import lines_of_blocks


def starts_of(text):
    """Places at which a line begins."""
    found, at = [], 0
    while at < len(text):
        found.append(at)
        while at < len(text) and text[at] not in "\r\n":
            at += 1
        at += 2 if text[at:at + 2] == "\r\n" else 1
    return found


def blocks_of(rng, files=25):
    rows = []
    for f in range(files):
        numbers = sorted(rng.sample(range(40), rng.randrange(1, 12)))
        rows += [(f"f{f}", n, "".join(rng.choices("abé\U0001f600\r\n", [3, 3, 1, 1, 2, 2], k=rng.randrange(6)))) for n in numbers]
    return rows


def test_index_equals_a_walk_over_the_files(spark, monkeypatch):
    monkeypatch.setattr(lineindex, "RANGE_BITS", 2)
    rows = blocks_of(random.Random(1))
    expected = set()
    for f in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == f]
        starts, at = starts_of("".join(r[2] for r in mine)), 0
        for _, n, text in mine:
            here = [s - at for s in starts if at <= s < at + len(text)]
            expected.add((f, n, sum(s < at for s in starts), len(here), here[0] if here else None))
            at += len(text)
    found = lineindex.index_blocks(spark.createDataFrame(rows, "file_path string, block_no long, text string"))
    assert {tuple(r) for r in found.collect()} == expected


def test_fetched_lines_equal_all_lines(spark, monkeypatch):
    blocks = spark.createDataFrame(blocks_of(random.Random(2)), "file_path string, block_no long, text string")
    index, lines = lineindex.index_blocks(blocks), lines_of_blocks(blocks)
    expected = {tuple(r) for r in lines.select("file_path", "line_no", "line").collect()}
    beyond = spark.createDataFrame([("f1", 10_000), ("none", 0)], "file_path string, line_no long")
    for most in (0, 10_000):
        monkeypatch.setattr(lineindex, "FILTERED_STRETCHES", most)
        found = lineindex.fetch_lines(lines.select("file_path", "line_no").union(beyond), blocks, index)
        assert {tuple(r) for r in found.collect()} == expected


def test_raw_lines_of_report_rows(spark, sf0001, tmp_path):
    index = review.index_line_files(spark, sf0001, str(tmp_path))
    blocks, stored = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("line_files", "corpus_lines"))
    files = {r[0] for r in blocks.select("file_path").distinct().collect()}
    report = spark.read.parquet(f"{sf0001}/prior_report.parquet")
    rows = [r for r in report.select("path", "src_file", "tgt_file", "index").distinct().collect() if r.path + r.src_file in files][:20]
    lines = {(r.file_path, r.line_no): r.line.removeprefix("﻿") for r in stored.collect()}
    found = review.raw_lines(spark.createDataFrame(rows), blocks, index).collect()
    assert len(found) == len(rows) > 0
    for r in found:
        assert (r.src_line or "").removeprefix("﻿") == lines[r.path + r.src_file, r["index"]]
        assert (r.tgt_line or "").removeprefix("﻿") == lines[r.path + r.tgt_file, r["index"]]
