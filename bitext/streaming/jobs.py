"""Streaming jobs: survivor counts and exact pair deduplication kept current
as corpus lines arrive, and a screening report upserted as corpora are
registered.  Each job runs what is available now and stops; a rerun with
the same output folder resumes from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.operators.clean import clean_pairs
from bitext.operators.gates import all_passed, length_ratio_gate, number_agreement_gate
from bitext.operators.sampling import assign_split
from bitext.plans.pairs import PRODUCTION_LENGTH_LIMIT, PRODUCTION_NUMBER_THRESHOLD
from bitext.session import new_run_dir
from bitext.sources import corpora
from bitext.sources.reports import write_if_any
from bitext.sources.tables import MANIFEST_COLUMNS, Tables
from bitext.streaming.pairs import (
    batch_folder_writer,
    complete_pairs,
    read_batches,
    read_line_stream,
    run_to_end,
)

MANIFEST_SCHEMA = (
    "dataset_id string, path string, src_file string, tgt_file string, src_lang string, tgt_lang string, "
    "registered_at timestamp"
)


def screened(pairs: DataFrame) -> DataFrame:
    """Cleaned pairs with the production length and number verdicts."""
    judged = number_agreement_gate(length_ratio_gate(clean_pairs(pairs), PRODUCTION_LENGTH_LIMIT),
                                   PRODUCTION_NUMBER_THRESHOLD)
    return judged.withColumn("eval", all_passed("length_passed", "numbers_passed"))


def survivors_stream(spark: SparkSession, manifest: DataFrame, lines_path: str, out_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Survivor counts per corpus over every line under ``lines_path`` so far.

    Pairs and their verdicts land in ``out_dir/pairs`` batch by batch; the
    counts are read from there, each pair once."""
    stream = complete_pairs(read_line_stream(spark, lines_path, max_files_per_trigger), manifest)

    def judge(batch: DataFrame) -> DataFrame:
        return screened(batch).select("dataset_id", "index", "eval")

    run_to_end(stream, batch_folder_writer(f"{out_dir}/pairs", judge), f"{out_dir}/checkpoint")
    rows = read_batches(spark, f"{out_dir}/pairs", "dataset_id string, index long, eval boolean")
    return rows.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("eval")).alias("survivors")
    )


def distinct_pairs_stream(spark: SparkSession, manifest: DataFrame, lines_path: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per distinct cleaned pair over every line so far, with its
    occurrence count and first (dataset_id, index)."""
    stream = complete_pairs(read_line_stream(spark, lines_path, max_files_per_trigger), manifest)

    def clean(batch: DataFrame) -> DataFrame:
        return clean_pairs(batch).select("dataset_id", "index", "text1", "text2")

    run_to_end(stream, batch_folder_writer(f"{out_dir}/pairs", clean), f"{out_dir}/checkpoint")
    rows = read_batches(spark, f"{out_dir}/pairs", "dataset_id string, index long, text1 string, text2 string")
    grouped = rows.groupBy("text1", "text2").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min(F.struct("dataset_id", "index")).alias("first")
    )
    return grouped.select(
        "text1", "text2", "occurrences",
        F.col("first.dataset_id").alias("first_dataset_id"), F.col("first.index").alias("first_index"),
    )


def screen_registrations(spark: SparkSession, manifest_path: str, lines: DataFrame, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Screening report kept current as manifest rows arrive under
    ``manifest_path``, late registrations included.

    Each batch's corpora are paired against the line table, judged, and
    written into ``out_dir/report`` partitioned by ``dataset_id`` with
    dynamic partition overwrite: a corpus processed again replaces its own
    rows (an upsert on ``(dataset_id, index)``), and corpora without lines
    add nothing."""
    reader = spark.readStream.schema(MANIFEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    registrations = reader.parquet(manifest_path).select(*MANIFEST_COLUMNS)
    report = f"{out_dir}/report"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("dataset_id").agg(F.max_by(F.struct(*MANIFEST_COLUMNS), "registered_at").alias("m"))
        manifest = latest.select("m.*")
        judged = screened(corpora.read_corpora(manifest, lines)).select(
            "dataset_id", "index", "eval", "length_clash_diff_ratio", "number_clash_similarity"
        )
        (judged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dataset_id").parquet(report))

    run_to_end(registrations, upsert, f"{out_dir}/checkpoint")
    schema = "index long, eval boolean, length_clash_diff_ratio double, number_clash_similarity double, dataset_id string"
    try:
        rows = spark.read.schema(schema).parquet(report)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise
    return rows.select("dataset_id", "index", "eval", "length_clash_diff_ratio", "number_clash_similarity")


def split_report_stream(spark: SparkSession, report_path: str, out_dir: str, seed: int = 0,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Training, validation and test rows of every report file under
    ``report_path`` so far, each batch added to ``out_dir/split``.

    A row's label depends on its key and the seed alone, so batches need not know
    each other.  A stopped run goes on after its last finished batch and writes the
    interrupted one anew.  Batches without accepted rows leave no files."""
    schema = spark.read.parquet(report_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    labelled = assign_split(reader.parquet(report_path), seed)
    folder = f"{out_dir}/split"

    def add(batch: DataFrame, batch_id: int) -> None:
        write_if_any(batch, f"{folder}/batch={batch_id}")

    run_to_end(labelled, add, f"{out_dir}/checkpoint")
    rows = read_batches(spark, folder, labelled.schema, key=None)
    return rows.select(*labelled.columns)


def table_glob(tables_dir: str, name: str) -> str:
    """A glob matching the one Parquet file or folder of table ``name``: file
    stream sources take folders or globs, not single-file paths."""
    return f"{tables_dir}/{name}.parque[t]"


def streaming_survivors_per_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Survivor counts with the line table read as a stream."""
    manifest = Tables(spark, tables_dir).manifest()
    out = out_dir or new_run_dir(spark, "streaming_survivors_per_corpus")
    return survivors_stream(spark, manifest, table_glob(tables_dir, "corpus_lines"), out)


def streaming_distinct_pairs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct cleaned pairs with the line table read as a stream."""
    manifest = Tables(spark, tables_dir).manifest()
    out = out_dir or new_run_dir(spark, "streaming_distinct_pairs")
    return distinct_pairs_stream(spark, manifest, table_glob(tables_dir, "corpus_lines"), out)


def incremental_screen_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Screening report upserted per registered corpus, with the manifest
    table read as a stream."""
    lines = Tables(spark, tables_dir).lines()
    out = out_dir or new_run_dir(spark, "incremental_screen_report")
    return screen_registrations(spark, table_glob(tables_dir, "corpus_manifest"), lines, out)


def split_report_in_batches(spark: SparkSession, tables_dir: str, out_dir: str | None = None, seed: int = 0) -> DataFrame:
    """The split of the stored report, read as a stream."""
    out = out_dir or new_run_dir(spark, "split_report_in_batches")
    return split_report_stream(spark, table_glob(tables_dir, "prior_report"), out, seed)
