"""Pair-level jobs against plain-Python statements over every pair of the
test tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import pytest

import model
from bitext.plans import pairs


def python_pairs(folder):
    rows = duckdb.sql(f"""
        SELECT m.dataset_id, s.line_no, s.line, t.line
        FROM '{folder}/corpus_manifest.parquet' m
        JOIN '{folder}/corpus_lines.parquet' s ON s.file_path = m.path || m.src_file
        JOIN '{folder}/corpus_lines.parquet' t ON t.file_path = m.path || m.tgt_file AND t.line_no = s.line_no
    """).fetchall()
    return [(d, i, model.clean(a), model.clean(b)) for d, i, a, b in rows]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, python_pairs(folder)


def test_survivors_and_reasons(spark, case):
    folder, rows = case
    want = defaultdict(Counter)
    for d, _, a, b in rows:
        lf = model.length_ratio(a, b) > 1.7
        nf = not (model.number_similarity(a, b) > 0.75 or not model.numbers(a) or not model.numbers(b))
        c = want[d]
        c["pairs"] += 1
        c["length_fail"] += lf
        c["number_fail"] += nf
        c["both_fail"] += lf and nf
        c["passed"] += not lf and not nf
    got = {r["dataset_id"]: r.asDict() for r in pairs.rejection_reasons_per_corpus(spark, folder).collect()}
    assert {d: {k: got[d][k] for k in c} for d, c in want.items()} == {d: dict(c) for d, c in want.items()}
    surv = {r["dataset_id"]: (r["pairs"], r["survivors"]) for r in pairs.survivors_per_corpus(spark, folder).collect()}
    assert surv == {d: (c["pairs"], c["passed"]) for d, c in want.items()}


def test_exact_duplicates_and_copies(spark, case):
    folder, rows = case
    seen = set()
    want = {}
    for d, i, a, b in sorted(rows):
        want[(d, i)] = (a, b) in seen
        seen.add((a, b))
    got = {(r["dataset_id"], r["index"]): r["exact_duplicate_seen"]
           for r in pairs.mark_exact_duplicates_job(spark, folder).collect()}
    assert got == want
    copies = Counter(d for d, _, a, b in rows if a == b and a)
    share = {r["dataset_id"]: r["copies"] for r in pairs.untranslated_share(spark, folder).collect()}
    assert {d: n for d, n in share.items() if n} == dict(copies)


def test_untranslated_pairs_clean_each_text_once(spark, tmp_path):
    manifest = [("d", "/x/", "a.en", "a.es", "en", "es", None)]
    spark.createDataFrame(manifest, "dataset_id string, path string, src_file string, tgt_file string, src_lang string, tgt_lang string, "
                          "registered_at timestamp").write.parquet(f"{tmp_path}/corpus_manifest.parquet")
    sides = {"/x/a.en": ["Same  text", "one", "", "<b>tag</b>"], "/x/a.es": [" Same  text", "uno", "", "tag"]}
    lines = [(path, i, line) for path, side in sides.items() for i, line in enumerate(side)]
    spark.createDataFrame(lines, "file_path string, line_no long, line string").write.parquet(f"{tmp_path}/corpus_lines.parquet")
    copies = pairs.untranslated_pairs(spark, str(tmp_path))
    assert sorted(map(tuple, copies.collect())) == [("d", 0, "Same  text"), ("d", 3, "tag")]
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (copies, pairs.clean_pairs_job(spark, str(tmp_path)))]
    assert plans[0].count("regexp_replace") == plans[1].count("regexp_replace") > 0
