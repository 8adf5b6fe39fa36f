"""Reports merged in place."""

from pathlib import Path

from bitext.plans import review
from bitext.sources.merged import merge_report, read_stored_report, store_report

KEY = ("corpus", "no")
SCHEMA = "corpus string, no long, score double"


def files(path):
    return {p for p in Path(path, "rows").rglob("*.parquet")}


def test_only_buckets_with_changes_are_written(spark, tmp_path):
    path = str(tmp_path / "report")
    rows = {("a", i): float(i) for i in range(50)} | {(None, 1): None}
    frame = lambda found: spark.createDataFrame([(*k, v) for k, v in found.items()], SCHEMA)
    read = lambda: {(r.corpus, r.no): r.score for r in read_stored_report(spark, path).collect()}
    store_report(frame(rows), path, KEY, buckets=8)
    first = files(path)
    assert read() == rows and merge_report(frame(rows), path, KEY) == 0 and files(path) == first

    changes = {("a", 3): None, (None, 1): 2.5}
    assert 1 <= merge_report(frame(rows | changes), path, KEY) <= 2
    assert read() == rows | changes and first < files(path)
    assert len({p.parent.parent for p in files(path) - first}) <= 2

    assert merge_report(frame({("new", 7): 1.0}), path, KEY) == 1
    assert read() == rows | changes | {("new", 7): 1.0}


def test_files_of_a_stopped_merge_are_not_read(spark, tmp_path):
    path = str(tmp_path / "report")
    store_report(spark.createDataFrame([("a", 1, 1.0)], SCHEMA), path, KEY, buckets=1)
    left = spark.createDataFrame([("a", 1, 9.0)], SCHEMA)
    left.write.parquet(f"{path}/rows/report_bucket=0/report_version=00000001-stopped")
    assert [r.score for r in read_stored_report(spark, path).collect()] == [1.0]


def test_an_empty_report_takes_rows(spark, tmp_path):
    path = str(tmp_path / "report")
    store_report(spark.createDataFrame([], SCHEMA), path, KEY)
    assert read_stored_report(spark, path).count() == 0
    assert merge_report(spark.createDataFrame([("a", 1, 1.0)], SCHEMA), path, KEY) == 1
    assert read_stored_report(spark, path).count() == 1


def test_a_second_refresh_writes_nothing(spark, odd, tmp_path):
    first = sorted(map(str, review.refresh_report_metrics(spark, odd, str(tmp_path)).collect()))
    written = files(tmp_path / "report")
    assert sorted(map(str, review.refresh_report_metrics(spark, odd, str(tmp_path)).collect())) == first
    assert files(tmp_path / "report") == written
