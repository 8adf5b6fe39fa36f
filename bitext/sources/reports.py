"""Report tables at rest: Parquet reads and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A report written by ``write_report`` (or any Parquet report)."""
    return spark.read.parquet(path)


def write_report(df: DataFrame, path: str, compression: str | None = "zstd",
                 partition_by: tuple[str, ...] = ()) -> str:
    """Write a report as Parquet, replacing what was at ``path``.

    Spark's commit protocol writes task output to a staging area and moves it
    in place only when the job commits, so a rerun after a stop replaces a
    partial output instead of appending to it."""
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_if_any(df: DataFrame, path: str, compression: str | None = None) -> bool:
    """Write ``df`` only when it has at least one row; returns whether it did."""
    if df.isEmpty():
        return False
    write_report(df, path, compression)
    return True
