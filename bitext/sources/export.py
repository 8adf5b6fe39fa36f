"""The clean-pair text export: one delimited line per accepted pair.

A line is ``dataset_id<SEP>index<METADATA>text1<SEP>text2``.  Texts are
flattened to one line first (LF, CR and tab become spaces) and are written
byte for byte, without quoting, so a text may itself hold ``<SEP>``: parsing
therefore splits only at the first delimiter of each kind.  A header line
``dataset_id<SEP>index<SEP>text1<SEP>text2`` may start a file; part files
written here have none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.functions.text import flatten_lines

# Field delimiter, key/text delimiter, and the header line of an export.
SEP = "<SEP>"
METADATA = "<METADATA>"
HEADER = "dataset_id<SEP>index<SEP>text1<SEP>text2"


def export_line(pairs: DataFrame) -> Column:
    """The export line of each pair of a table with ``dataset_id, index,
    text1, text2``."""
    return F.concat(
        F.col("dataset_id"), F.lit(SEP), F.col("index").cast("string"), F.lit(METADATA),
        flatten_lines("text1"), F.lit(SEP), flatten_lines("text2"),
    )


def write_pairs_text(pairs: DataFrame, path: str) -> str:
    """Write the export lines of ``pairs`` as UTF-8 text part files under
    ``path``, replacing what was there.  No header line is written."""
    pairs.select(export_line(pairs).alias("value")).write.mode("overwrite").text(path)
    return path


def parse_export_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Parse export lines into ``(pairs, quarantine)``.

    Empty lines and header lines are skipped.  A line splits at its first
    ``<METADATA>``; the left part splits at its first ``<SEP>`` into
    ``dataset_id`` and a decimal ``index``; the right part at its first
    ``<SEP>`` into ``text1`` and ``text2`` (which keeps any later ``<SEP>``).
    ``pairs`` has ``dataset_id, index, text1, text2`` plus the other input
    columns; ``quarantine`` holds every other input row unchanged, for lines
    missing a delimiter or with an index that is not a bigint."""
    rest = [c for c in lines.columns if c != line_col]
    body = lines.filter((F.col(line_col) != "") & (F.col(line_col) != HEADER))
    meta = F.split(F.col(line_col), METADATA, 2)
    parts = body.select(*rest, line_col, meta.alias("_m"))
    key = F.split(F.col("_m")[0], SEP, 2)
    texts = F.split(F.col("_m")[1], SEP, 2)
    parsed = parts.select(
        *rest, line_col,
        (F.size("_m") == 2).alias("_has_meta"),
        F.when(F.size("_m") == 2, key).alias("_k"),
        F.when(F.size("_m") == 2, texts).alias("_t"),
    )
    index_text = F.col("_k")[1]
    ok = (
        F.col("_has_meta")
        & (F.size("_k") == 2)
        & (F.size("_t") == 2)
        & F.coalesce(index_text.rlike("^[0-9]+$"), F.lit(False))
        & index_text.try_cast("long").isNotNull()
    )
    good = parsed.filter(ok).select(
        F.col("_k")[0].alias("dataset_id"),
        index_text.try_cast("long").alias("index"),
        F.col("_t")[0].alias("text1"),
        F.col("_t")[1].alias("text2"),
        *rest,
    )
    bad = parsed.filter(~ok).select(*rest, line_col)
    return good, bad


def read_pairs_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse export part files under ``path`` (header or not) into
    ``(pairs, quarantine)``; quarantined rows carry ``file_path`` and the
    0-based ``line_no``."""
    from bitext.sources.linefiles import read_numbered_lines

    lines = read_numbered_lines(spark, path).select(
        "file_path", F.col("index").alias("line_no"), F.col("value").alias("line")
    )
    return parse_export_lines(lines)
