"""Named input tables of a curation workspace.

A workspace is a folder holding one Parquet table per name.  Every accessor
selects only the columns curation uses, so scans prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MANIFEST_COLUMNS = ("dataset_id", "path", "src_file", "tgt_file", "src_lang", "tgt_lang", "registered_at")
LINE_COLUMNS = ("file_path", "line_no", "line")
BLOCK_COLUMNS = ("file_path", "block_no", "text")
REPORT_COLUMNS = (
    "dataset_id", "path", "src_file", "tgt_file", "index", "eval", "len_text1", "len_text2",
    "lang_identify_prob1", "lang_identify_prob2", "length_clash_diff_ratio", "number_clash_similarity",
)
EXPORT_COLUMNS = ("file_name", "line_no", "line")
SAMPLE_COLUMNS = ("sample_id", "text", "lang", "source")


class Tables:
    """Reads the tables of one workspace folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
        df = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return df.select(*columns) if columns else df

    def manifest(self) -> DataFrame:
        return self.table("corpus_manifest", MANIFEST_COLUMNS)

    def lines(self) -> DataFrame:
        return self.table("corpus_lines", LINE_COLUMNS)

    def line_files(self) -> DataFrame:
        return self.table("line_files", BLOCK_COLUMNS)

    def prior_report(self) -> DataFrame:
        return self.table("prior_report", REPORT_COLUMNS)

    def export_lines(self) -> DataFrame:
        return self.table("export_lines", EXPORT_COLUMNS)

    def lang_samples(self) -> DataFrame:
        return self.table("lang_samples", SAMPLE_COLUMNS)
