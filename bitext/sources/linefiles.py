"""Numbered line files: UTF-8 text read with each line's 0-based position.

Spark's text source splits files into blocks and packs blocks into tasks by
size, so neither the task order nor the row order across tasks is file
order.  Within one block, however, rows arrive in file order and receive
consecutive ``monotonically_increasing_id`` values.  Each line's number is
therefore

    (lines in the file's earlier blocks) + (id - first id of its block).

Only one row per block is aggregated and shuffled to compute the block
offsets; that small table goes back to the lines through a size-checked
broadcast.  The files are scanned once and the scan is materialised, because
blocks depend on the number of cores, which can change between two scans.

``lines_of_blocks`` numbers the lines of files that arrive as a table of text
blocks instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bitext.session import broadcast_bounded, cut_lineage

BOM = "\ufeff"


def read_numbered_lines(spark: SparkSession, paths: str | list[str], strip_bom: bool = True,
                        check_utf8: bool = True) -> DataFrame:
    """One row per line of the text files at ``paths``: ``file_path``,
    ``index`` (0-based line number, blank lines counted) and ``value`` (the
    line without its LF, CR or CRLF terminator).

    A U+FEFF at the very start of a file is dropped when ``strip_bom``.
    With ``check_utf8`` a line holding invalid UTF-8 raises an error."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_id"),
        "value",
    )
    raw = cut_lineage(raw)
    blocks = raw.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_id").alias("_first_id")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "file_path", "block_start", "_first_id",
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset"),
    )
    numbered = raw.join(broadcast_bounded(blocks), ["file_path", "block_start"]).select(
        "file_path", (F.col("_offset") + F.col("_id") - F.col("_first_id")).alias("index"), "value"
    )
    value = F.col("value")
    if check_utf8:
        value = F.validate_utf8(value)
    if strip_bom:
        value = F.when((F.col("index") == 0) & F.startswith(value, F.lit(BOM)), F.substring(value, 2, 2**31 - 1)).otherwise(value)
    return numbered.select("file_path", "index", value.alias("value"))


LINE_END = r"\r\n|\r|\n"
# Blocks are numbered within ranges of this many bits, and then the ranges, so
# that no task sorts the blocks of a whole file.
RANGE_BITS = 12


def lines_of_blocks(blocks: DataFrame) -> DataFrame:
    """``file_path, line_no, line`` of files given as ``file_path, block_no,
    text``, the text of a file being its blocks joined in order.

    LF, CR and CRLF end a line, also where a block ends between CR and LF; the
    last line needs no end.  Only the first and last piece of a block can
    belong to a line that other blocks share, so only those are grouped."""
    in_range = Window.partitionBy("file_path", "range").orderBy("block_no")
    earlier = in_range.rowsBetween(Window.unboundedPreceding, -1)
    opens, closes = F.startswith("text", F.lit("\n")), F.endswith("text", F.lit("\r"))

    def without_lf(split_end: Column) -> Column:
        return F.when(split_end, F.substring("text", 2, 2**31 - 1)).otherwise(F.col("text"))

    rows = blocks.filter(F.col("text") != "").withColumn("range", F.shiftright("block_no", RANGE_BITS))
    rows = rows.select(
        "file_path", "range", "block_no", opens.alias("opens"), closes.alias("closes"),
        without_lf(F.coalesce(F.lag(closes).over(in_range), F.lit(False)) & opens).alias("text"),
    )
    rows = rows.withColumn("ends", F.regexp_count("text", F.lit(LINE_END)))
    rows = rows.withColumn("before", F.coalesce(F.sum("ends").over(earlier), F.lit(0)))
    rows = cut_lineage(rows)

    ranges = rows.groupBy("file_path", "range").agg(
        F.min("block_no").alias("first_block"), F.min_by("opens", "block_no").alias("opens"),
        F.max_by("closes", "block_no").alias("closes"), F.sum("ends").alias("ends"),
    )
    by_range = Window.partitionBy("file_path").orderBy("range")
    ranges = ranges.withColumn("split_end", F.coalesce(F.lag("closes").over(by_range), F.lit(False)) & F.col("opens"))
    ends = F.col("ends") - F.col("split_end").cast("long")
    ranges = ranges.select(
        "file_path", "range", "first_block", "split_end",
        F.coalesce(F.sum(ends).over(by_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
    )

    rows = rows.join(ranges, ["file_path", "range"])
    first = F.col("block_no") == F.col("first_block")
    start = F.col("offset") + F.col("before") - F.when(F.col("split_end") & ~first, 1).otherwise(0)
    pieces = F.split(without_lf(F.col("split_end") & first), LINE_END, -1)
    rows = rows.select("file_path", "block_no", start.alias("start"), pieces.alias("pieces"))
    rows = rows.select("file_path", "block_no", "start", F.size("pieces").alias("n"), F.posexplode("pieces").alias("i", "line"))
    rows = rows.select(
        "file_path", "block_no", (F.col("start") + F.col("i")).alias("line_no"), "line",
        (F.col("i") < F.col("n") - 1).alias("ended"), ((F.col("i") > 0) & (F.col("i") < F.col("n") - 1)).alias("whole"),
    )
    shared = rows.filter(~F.col("whole")).groupBy("file_path", "line_no").agg(
        F.array_sort(F.collect_list(F.struct("block_no", "line"))).alias("parts"), F.max("ended").alias("ended"))
    shared = shared.select("file_path", "line_no", F.array_join("parts.line", "").alias("line"), "ended")
    return rows.filter("whole").select("file_path", "line_no", "line").unionByName(
        shared.filter(F.col("ended") | (F.col("line") != "")).drop("ended"))
