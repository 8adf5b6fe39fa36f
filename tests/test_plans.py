"""Plan shapes: filters reach the scan, Python runs only where it must, the
pair table shuffles once, and nothing is gathered into one task."""

from __future__ import annotations

from bitext.operators.gates import length_ratio_gate
from bitext.plans import pairs, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metric_filter_reaches_the_scan(spark, data_dir):
    p = plan(reports.filter_by_metric(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(lang_identify_prob1), LessThan(lang_identify_prob1,0.2)]" in p


def test_scan_reads_only_needed_columns(spark, data_dir):
    p = plan(reports.long_pair_share(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<dataset_id:string,len_text1:bigint>" in p


def test_survivors_use_python_only_for_normal_forms(spark, data_dir):
    p = plan(pairs.survivors_per_corpus(spark, f"{data_dir}/sf0.01"))
    assert p.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in p
    # Each side is shuffled once to pair the lines; the per-corpus count adds one.
    assert p.count("Exchange hashpartitioning(dataset_id") == 3
    # Each side's scan carries its file paths as a pushed filter.
    assert p.count("PushedFilters: [In(file_path, [") == 2


def test_no_single_partition(spark, data_dir):
    p = plan(pairs.survivors_per_corpus(spark, f"{data_dir}/sf0.01"))
    assert "SinglePartition" not in p


def test_words_of_a_text_are_counted_once(spark):
    texts = spark.range(2).selectExpr("string(id) text1", "string(id + 1) text2")
    p = plan(length_ratio_gate(texts, reject_empty=True))
    assert p.count("regexp") == 2
