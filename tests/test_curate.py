"""Curation runs end to end: reports, the export of the same pairs, reruns
over a stopped run's leftovers, and the presets' verdicts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from bitext.operators.report import AUDIT_COLUMNS, FULL_COLUMNS, LEAN_COLUMNS
from bitext.plans import curate
from bitext.plans.pairs import screened_pairs
from bitext.sources.export import parse_export_lines


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def _export_keys(spark, folder):
    lines = spark.read.text(f"{folder}/export").select(F.col("value").alias("line"))
    good, bad = parse_export_lines(lines)
    assert bad.count() == 0
    return sorted((r["dataset_id"], r["index"]) for r in good.collect())


def test_production_report_and_export_agree(spark, tables):
    out = tempfile.mkdtemp(prefix="run-curate-")
    rep = curate.curate_corpus(spark, tables, "production", out_dir=out)
    assert tuple(rep.columns) == LEAN_COLUMNS
    rows = rep.collect()
    keys = sorted((r["dataset_id"], r["index"]) for r in rows)
    assert len(keys) == len(set(keys)) and all(r["eval"] for r in rows)
    assert keys == _export_keys(spark, out)
    # Accepted pairs pass the length and number gates as judged on their own.
    gates = screened_pairs(spark, tables).filter(~(F.col("length_passed") & F.col("numbers_passed")))
    bad = {(r["dataset_id"], r["index"]) for r in gates.collect()}
    assert not bad & set(keys)


def test_rerun_replaces_a_stopped_run(spark, tables):
    out = tempfile.mkdtemp(prefix="run-curate-")
    clean = sorted(tuple(r) for r in curate.curate_corpus(spark, tables, "production", out_dir=out + "/a").collect())
    # Leftovers of a stopped run: a partial report and export in the folder.
    rep = spark.createDataFrame([("x", "/p/", "a", "b", 1, True, 1, 1, 0.5)], ", ".join(
        f"{c} {t}" for c, t in zip(LEAN_COLUMNS, ["string"] * 4 + ["long", "boolean", "long", "long", "double"])))
    rep.write.parquet(out + "/b/report")
    spark.createDataFrame([("x<SEP>1<METADATA>a<SEP>b",)], "value string").write.text(out + "/b/export")
    again = curate.curate_corpus(spark, tables, "production", out_dir=out + "/b")
    assert sorted(tuple(r) for r in again.collect()) == clean
    assert _export_keys(spark, out + "/b") == sorted((r[0], r[4]) for r in clean)


def test_full_report_matches_production_rows(spark, tables):
    full = curate.curate_corpus(spark, tables, "full_report")
    assert tuple(full.columns) == FULL_COLUMNS
    assert full.filter((F.col("lang_identify_prob1") <= 0.3) | (F.col("lang_identify_prob2") <= 0.3)).count() == 0
    prod = curate.curate_corpus(spark, tables, "production")
    assert sorted(prod.select("dataset_id", "index").collect()) == sorted(full.select("dataset_id", "index").collect())


def test_audit_keeps_every_pair(spark, tables):
    audit = curate.curate_corpus(spark, tables, "audit")
    assert tuple(audit.columns) == AUDIT_COLUMNS
    from bitext.plans.pairs import load_pairs

    assert audit.count() == load_pairs(spark, tables).count()
    assert audit.filter(F.col("length_clash_diff_ratio") > 2.0).filter("eval").count() == 0


def test_dedup_exact_preset(spark, tables):
    rep = curate.curate_corpus(spark, tables, "dedup_exact")
    assert tuple(rep.columns) == curate.DEDUP_EXACT_COLUMNS
    rows = rep.collect()
    assert any(not r["eval"] and r["min_hash_similarity2"] == 1.0 for r in rows)
    assert all(not r["eval"] for r in rows if r["min_hash_similarity1"] >= 0.7 or r["min_hash_similarity2"] >= 0.7)
