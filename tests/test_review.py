"""Review jobs that compare a report with its lines, on small tables made up
for these tests."""

import pytest

from bitext.plans import review

LINES = {
    "/d/a.en": ["Room 7", "Red green blue pink", "Same text here"],
    "/d/a.es": ["Sala 8", "Rojo verde", "Mismo texto ahora"],
    "/d/b.en": ["Same text here"],
    "/d/b.es": ["Mismo texto ahora"],
}
#: dataset_id, index, eval, len_text1, len_text2, probabilities, length ratio, number similarity
REPORT = [
    ("a", 0, True, 6, 6, 0.9, 0.9, 1.0, 1.0),
    ("a", 1, False, 19, 10, 0.9, 0.9, 2.0, 1.0),
    ("a", 2, True, 1, 1, 0.9, 0.9, 1.5, 1.0),
    ("a", 2, False, 1, 1, 0.2, 0.9, None, 1.0),
    ("b", 0, True, 14, 17, 0.9, 0.9, 1.0, 1.0),
    ("b", 5, False, 9, 9, 0.9, 0.8, 1.2, 1.0),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("review"))
    files = {d: (d, "/d/", f"{d}.en", f"{d}.es") for d in "ab"}
    spark.createDataFrame(
        [(*f, "en", "es", None) for f in files.values()],
        "dataset_id string, path string, src_file string, tgt_file string, src_lang string, tgt_lang string, registered_at timestamp",
    ).write.parquet(f"{folder}/corpus_manifest.parquet")
    spark.createDataFrame(
        [(path, i, line) for path, found in LINES.items() for i, line in enumerate(found)],
        "file_path string, line_no long, line string",
    ).write.parquet(f"{folder}/corpus_lines.parquet")
    spark.createDataFrame(
        [(*files[r[0]], *r[1:]) for r in REPORT],
        "dataset_id string, path string, src_file string, tgt_file string, index long, eval boolean, len_text1 long, len_text2 long, "
        "lang_identify_prob1 double, lang_identify_prob2 double, length_clash_diff_ratio double, number_clash_similarity double",
    ).write.parquet(f"{folder}/prior_report.parquet")
    return folder


def test_drift_lists_only_changed_metrics(spark, tables):
    found = review.report_metric_drift(spark, tables).collect()
    assert sorted(map(tuple, found)) == [("a", 0, 1.0, 1.0, 1.0, 0.0), ("a", 2, 1.5, 1.0, 1.0, 1.0)]


def test_equal_pairs_under_several_accepted_keys(spark, tables):
    found = review.split_leakage_risk(spark, tables).collect()
    assert list(map(tuple, found)) == [("Same text here", "Mismo texto ahora", 2, 2)]


def test_refresh_replaces_metrics_and_verdict(spark, tables):
    found = review.refresh_report_metrics(spark, tables).select(
        "dataset_id", "index", "eval", "len_text1", "len_text2", "lang_identify_prob1", "length_clash_diff_ratio", "number_clash_similarity")
    assert sorted(map(tuple, found.collect())) == [
        ("a", 0, False, 6, 6, 0.9, 1.0, 0.0),
        ("a", 1, False, 19, 10, 0.9, 2.0, 1.0),
        ("a", 2, True, 14, 17, 0.9, 1.0, 1.0),
        ("b", 0, True, 14, 17, 0.9, 1.0, 1.0),
        ("b", 5, True, 9, 9, 0.9, 1.2, 1.0),
    ]
