"""Corpora: the manifest, its line files, and the pair table built from them.

A corpus is one manifest row naming two line files in one folder.  Line ``i`` of
the source file translates line ``i`` of the target file; ``i`` is the pair's
``index`` and is never renumbered by later filtering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitext.session import broadcast_bounded

PAIR_COLUMNS = (
    "dataset_id", "path", "src_file", "tgt_file", "index",
    "text1", "text2", "expected_lang1", "expected_lang2",
)
KNOWN_LANGUAGES = ("en", "es", "pt", "fr", "de")


def corpus_files(manifest: DataFrame) -> DataFrame:
    """One row per (corpus, side): the file's full path and the corpus lineage.

    ``side`` is 1 for the source file and 2 for the target file."""
    base = manifest.select("dataset_id", "path", "src_file", "tgt_file", "src_lang", "tgt_lang")
    src = base.withColumns({"file_path": F.concat("path", "src_file"), "side": F.lit(1)})
    tgt = base.withColumns({"file_path": F.concat("path", "tgt_file"), "side": F.lit(2)})
    return src.unionByName(tgt)


# Most file paths a scan filter lists; beyond it the filter is left out.
MAX_LISTED_FILES = 10_000


def bounded_values(df: DataFrame, column: str, max_values: int) -> list | None:
    """The distinct values of a small column, or None when there are more
    than ``max_values`` (nothing larger is brought to the driver)."""
    rows = df.select(column).distinct().limit(max_values + 1).collect()
    return None if len(rows) > max_values else [r[0] for r in rows]


def side_lines(manifest: DataFrame, lines: DataFrame, side: int, max_index: int | None = None) -> DataFrame:
    """Lines of the manifest's source (``side`` 1) or target (2) files with
    their corpus lineage and ``index``.

    The file paths also go into the scan as an ``IN`` filter, so a line table
    stored in file order lets Parquet skip the other side's row groups.  The
    manifest's files are broadcast after a size check.  A line cap applies
    to raw line numbers before anything else."""
    files = corpus_files(manifest).filter(F.col("side") == side)
    paths = bounded_values(files, "file_path", MAX_LISTED_FILES)
    if paths is not None:
        lines = lines.filter(F.col("file_path").isin(paths))
    if max_index is not None:
        lines = lines.filter(F.col("line_no") < F.lit(max_index))
    return lines.join(broadcast_bounded(files), "file_path").withColumnRenamed("line_no", "index")


def tag_lines(manifest: DataFrame, lines: DataFrame, max_index: int | None = None) -> DataFrame:
    """Lines of the manifest's files (both sides) with their corpus and side."""
    return side_lines(manifest, lines, 1, max_index).unionByName(side_lines(manifest, lines, 2, max_index))


def read_corpora(manifest: DataFrame, lines: DataFrame, max_index: int | None = None) -> DataFrame:
    """The pair table: one row per line number present in both files of a corpus.

    Trailing lines of the longer file have no partner and drop (files of
    unequal length are truncated, as positional alignment implies).  Texts are
    raw; ``expected_lang1``/``expected_lang2`` are the manifest's languages as
    written.  Each side is scanned with its own file filter and shuffled once
    on ``(dataset_id, index)``; later per-pair aggregations keep that
    partitioning."""
    src = side_lines(manifest, lines, 1, max_index).select(
        "dataset_id", "path", "src_file", "tgt_file", "index",
        F.col("line").alias("text1"),
        F.col("src_lang").alias("expected_lang1"),
        F.col("tgt_lang").alias("expected_lang2"),
    )
    tgt = side_lines(manifest, lines, 2, max_index).select("dataset_id", "index", F.col("line").alias("text2"))
    return src.join(tgt, ["dataset_id", "index"]).select(*PAIR_COLUMNS)


def file_line_counts(lines: DataFrame) -> DataFrame:
    """Per file: line count and whether its first line starts with U+FEFF.

    Partial aggregation collapses hot files before the shuffle."""
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(F.when(F.col("line_no") == 0, F.startswith(F.col("line"), F.lit("\ufeff")))).alias("bom"),
    )


def validate_manifest(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per manifest row: line counts of both files, a status
    (``missing`` if either file has no lines, ``unequal`` if counts differ,
    else ``ok``), whether both languages are known, and whether either file
    starts with a byte-order mark."""
    counts = file_line_counts(lines)
    files = corpus_files(manifest)
    per_side = files.join(counts, "file_path", "left").groupBy("dataset_id").agg(
        F.coalesce(F.max(F.when(F.col("side") == 1, F.col("lines"))), F.lit(0)).cast("long").alias("src_lines"),
        F.coalesce(F.max(F.when(F.col("side") == 2, F.col("lines"))), F.lit(0)).cast("long").alias("tgt_lines"),
        F.coalesce(F.max("bom"), F.lit(False)).alias("bom"),
        F.first("src_lang").alias("src_lang"),
        F.first("tgt_lang").alias("tgt_lang"),
    )
    known = F.array(*[F.lit(x) for x in KNOWN_LANGUAGES])
    return per_side.select(
        "dataset_id",
        "src_lines",
        "tgt_lines",
        F.when((F.col("src_lines") == 0) | (F.col("tgt_lines") == 0), "missing")
        .when(F.col("src_lines") != F.col("tgt_lines"), "unequal")
        .otherwise("ok")
        .alias("status"),
        (F.array_contains(known, F.lower("src_lang")) & F.array_contains(known, F.lower("tgt_lang"))).alias("lang_ok"),
        "bom",
    )


def usable_manifest(manifest: DataFrame, validation: DataFrame, strict: bool = False) -> DataFrame:
    """Manifest rows curation may read: status ``ok`` or ``unequal``, or only
    ``ok`` when ``strict`` (files of unequal length are then left out rather
    than silently truncated)."""
    statuses = ("ok",) if strict else ("ok", "unequal")
    keep = validation.filter(F.col("status").isin(*statuses)).select("dataset_id")
    return manifest.join(broadcast_bounded(keep), "dataset_id", "left_semi")


def quarantined_corpora(validation: DataFrame) -> DataFrame:
    """Validation rows of corpora that are not ``ok``: missing files or files
    of unequal length."""
    return validation.filter(F.col("status") != "ok")
