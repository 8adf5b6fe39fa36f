"""Streaming jobs over lines arriving in shuffled files, stopped and resumed
from their checkpoint, equal the batch jobs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from bitext.operators.dedup import mark_exact_duplicates
from bitext.plans import pairs as batch
from bitext.operators.sampling import assign_split
from bitext.sources.tables import Tables
from bitext.streaming import jobs


def _arrivals(spark, tables_dir, parts=6):
    """Lines of the test table split into ``parts`` files of shuffled rows."""
    folder = tempfile.mkdtemp(prefix="run-stream-")
    lines = Tables(spark, tables_dir).lines().withColumn("_b", F.pmod(F.xxhash64("file_path", "line_no", F.lit(3)), F.lit(parts)))
    for b in range(parts):
        lines.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{folder}/src/part{b}")
    return folder


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_survivors_stream_resumes_without_double_counting(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    folder = _arrivals(spark, tables)
    manifest = Tables(spark, tables).manifest()
    live = f"{folder}/live"
    import shutil

    shutil.copytree(f"{folder}/src/part0", f"{live}/part0")
    shutil.copytree(f"{folder}/src/part1", f"{live}/part1")
    out = f"{folder}/out"
    first = jobs.survivors_stream(spark, manifest, f"{live}/*", out, max_files_per_trigger=1)
    assert first.count() > 0
    for b in range(2, 6):
        shutil.copytree(f"{folder}/src/part{b}", f"{live}/part{b}")
    again = jobs.survivors_stream(spark, manifest, f"{live}/*", out, max_files_per_trigger=2)
    # Running once more with nothing new changes nothing.
    final = jobs.survivors_stream(spark, manifest, f"{live}/*", out)
    assert _bag(again) == _bag(final) == _bag(batch.survivors_per_corpus(spark, tables))


def test_distinct_pairs_stream_equals_batch(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    folder = _arrivals(spark, tables)
    manifest = Tables(spark, tables).manifest()
    got = jobs.distinct_pairs_stream(spark, manifest, f"{folder}/src/*", f"{folder}/out", max_files_per_trigger=1)
    pairs = batch.load_clean_pairs(spark, tables)
    want = pairs.groupBy("text1", "text2").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min(F.struct("dataset_id", "index")).alias("f")
    ).select("text1", "text2", "occurrences", "f.dataset_id", "f.index")
    assert _bag(got) == _bag(want)
    firsts = mark_exact_duplicates(pairs, ["text1", "text2"], ["dataset_id", "index"]).filter(~F.col("exact_duplicate_seen"))
    assert firsts.count() == got.count()


def test_screen_report_upserts_late_registrations(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    folder = tempfile.mkdtemp(prefix="run-stream-")
    manifest = Tables(spark, tables).manifest()
    ordered = manifest.orderBy(F.desc("registered_at")).collect()
    schema = manifest.schema
    # Newest registrations arrive first; an older one arrives last, and one
    # corpus is registered twice.
    for i, chunk in enumerate([ordered[:4], ordered[4:], ordered[:1]]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{folder}/manifest/b{i}")
    lines = Tables(spark, tables).lines()
    got = jobs.screen_registrations(spark, f"{folder}/manifest/*", lines, f"{folder}/out", max_files_per_trigger=1)
    want = jobs.screened(batch.load_pairs(spark, tables)).select(
        "dataset_id", "index", "eval", "length_clash_diff_ratio", "number_clash_similarity")
    assert _bag(got) == _bag(want)


def test_report_split_goes_on_after_a_stop(spark, sf0001, tmp_path):
    report = spark.read.parquet(f"{sf0001}/prior_report.parquet")
    whole = assign_split(report, 3)
    arrivals, out = f"{tmp_path}/reports", f"{tmp_path}/out"
    report.filter("not eval or eval is null").coalesce(1).write.parquet(arrivals)
    assert jobs.split_report_stream(spark, arrivals, out, 3).count() == 0 and not (tmp_path / "out" / "split").exists()
    report.filter("eval").repartition(4).write.mode("append").parquet(arrivals)
    write, calls = jobs.write_if_any, []

    def failing(batch, path):
        calls.append(path)
        write(batch, path)
        if len(calls) == 2:  # made up for the test: a stop after a batch is written but before it is finished
            raise RuntimeError("stopped")

    jobs.write_if_any = failing
    try:
        with pytest.raises(Exception, match="stopped"):
            jobs.split_report_stream(spark, arrivals, out, 3, max_files_per_trigger=1)
    finally:
        jobs.write_if_any = write
    found = jobs.split_report_stream(spark, arrivals, out, 3, max_files_per_trigger=1)
    assert found.exceptAll(whole).isEmpty() and whole.exceptAll(found).isEmpty()
