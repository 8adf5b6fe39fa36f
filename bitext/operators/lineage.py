"""Lineage lookups: fetch the raw lines behind report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitext.session import broadcast_bounded

# Up to so many wanted lines are named in a filter that reaches the scan.
FILTERED_LINES = 1_000
ROW_KEY = ("dataset_id", "path", "src_file", "tgt_file", "index")


def attach_source_text(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``src_line`` and ``tgt_line``: the stored lines at
    ``path||src_file`` and ``path||tgt_file`` with ``line_no = index``,
    unstripped, or null when absent.  ``rows`` needs the lineage columns
    ``dataset_id, path, src_file, tgt_file, index``.

    The lines table is scanned once for both sides.  Of a table stored in file
    order, a few rows need only the row groups that hold their lines: their files
    and line numbers are a filter on the scan.  A larger row set is
    broadcast after a size check so the scan is filtered without a shuffle;
    a very large one is joined with a shuffle."""
    wanted = rows.select(*ROW_KEY).distinct()
    sides = wanted.select(
        *ROW_KEY,
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("side"), F.concat("path", "src_file").alias("file_path")),
                F.struct(F.lit(2).alias("side"), F.concat("path", "tgt_file").alias("file_path")),
            )
        ).alias("s"),
    ).select(*ROW_KEY, "s.side", "s.file_path")
    few = sides.select("file_path", "index").distinct().limit(FILTERED_LINES + 1).collect()
    if len(few) <= FILTERED_LINES:
        lines = lines.filter(F.col("file_path").isin({r[0] for r in few}) & F.col("line_no").isin({r[1] for r in few}))
    sides = broadcast_bounded(sides)
    hits = lines.join(sides, (lines["file_path"] == sides["file_path"]) & (lines["line_no"] == sides["index"]))
    found = hits.groupBy(*[sides[c] for c in ROW_KEY]).agg(
        F.max(F.when(F.col("side") == 1, F.col("line"))).alias("src_line"),
        F.max(F.when(F.col("side") == 2, F.col("line"))).alias("tgt_line"),
    )
    return rows.join(found, list(ROW_KEY), "left")
