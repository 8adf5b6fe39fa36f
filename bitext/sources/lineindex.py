"""An index of line files that are stored as blocks of text.

It holds, for every block, how many lines begin before it and in it.  With it,
single lines are fetched from the few blocks that hold them, whatever the size of
their file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bitext.session import broadcast_bounded, cut_lineage
from bitext.sources.linefiles import LINE_END, RANGE_BITS

# A line end with a character of the same block behind it; CR and LF stay together.
_BEGIN = rf"(?>{LINE_END})(?=[\s\S])"
_FIRST_BEGIN = rf"^([^\r\n]*(?>{LINE_END}))[\s\S]"
# Up to so many stretches of blocks are named in a filter that reaches the scan.
FILTERED_STRETCHES = 200


def index_blocks(blocks: DataFrame) -> DataFrame:
    """``file_path, block_no, lines_before, lines, first_start`` of each block of
    ``file_path, block_no, text``: lines that begin in earlier blocks, lines that
    begin in this one, and the place of the first character that begins a line,
    null if none does.

    A line begins at a file's first character and behind every LF, CR or CRLF that
    something follows, also where CR and LF lie in different blocks.  Null and
    empty blocks begin no line.  Blocks are counted within ranges and then the
    ranges, so no task sorts all blocks of a file."""
    rows = blocks.select("file_path", "block_no", F.shiftright("block_no", RANGE_BITS).alias("range"), F.coalesce("text", F.lit("")).alias("text"))
    last = F.when(F.col("text") != "", F.right("text", F.lit(1)))
    in_range = Window.partitionBy("file_path", "range").orderBy("block_no")
    earlier = in_range.rowsBetween(Window.unboundedPreceding, -1)
    by_range = Window.partitionBy("file_path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    behind = F.regexp_count("text", F.lit(_BEGIN))
    place = F.char_length(F.regexp_extract("text", _FIRST_BEGIN, 1))
    rows = cut_lineage(rows.select(
        "file_path", "block_no", "range", last.alias("last"), F.last(last, ignorenulls=True).over(earlier).alias("previous"),
        F.startswith("text", F.lit("\n")).alias("lf"), behind.alias("behind"), F.when(place > 0, place).alias("place")))

    ends = rows.groupBy("file_path", "range").agg(F.max_by("last", F.when(F.col("last").isNotNull(), F.col("block_no"))).alias("last"))
    ends = ends.select("file_path", "range", F.last("last", ignorenulls=True).over(by_range).alias("range_previous"))
    previous = F.coalesce("previous", "range_previous")
    fresh = previous.isNull() | (previous == "\n") | ((previous == "\r") & ~F.col("lf"))
    begins = F.col("last").isNotNull() & fresh
    counted = rows.join(ends, ["file_path", "range"]).select(
        "file_path", "block_no", "range", (F.col("behind") + begins.cast("long")).alias("lines"),
        F.when(begins, F.lit(0)).otherwise(F.col("place")).cast("long").alias("first_start"))
    counted = counted.withColumn("here", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    offsets = counted.groupBy("file_path", "range").agg(F.sum("lines").alias("all"))
    offsets = offsets.select("file_path", "range", F.coalesce(F.sum("all").over(by_range), F.lit(0)).alias("offset"))
    return counted.join(offsets, ["file_path", "range"]).select(
        "file_path", "block_no", (F.col("offset") + F.col("here")).alias("lines_before"), "lines", "first_start")


def fetch_lines(wanted: DataFrame, blocks: DataFrame, index: DataFrame) -> DataFrame:
    """``file_path, line_no, line`` for the distinct rows of ``wanted`` (``file_path,
    line_no``) that exist, read from only the blocks between a line's first
    character and the next line's."""
    wanted = broadcast_bounded(wanted.select("file_path", "line_no").distinct())
    starts = index.filter("lines > 0")
    following = Window.partitionBy("file_path").orderBy("block_no")
    starts = starts.join(wanted.select("file_path").distinct(), "file_path", "left_semi").withColumn("until", F.lead("block_no").over(following))
    here = (F.col("line_no") >= F.col("lines_before")) & (F.col("line_no") < F.col("lines_before") + F.col("lines"))
    found = cut_lineage(starts.join(wanted, "file_path").filter(here).select(
        "file_path", "line_no", (F.col("line_no") - F.col("lines_before")).cast("int").alias("place"), "first_start", F.col("block_no").alias("since"), "until"))

    stretches = found.select("file_path", "since", "until").distinct().limit(FILTERED_STRETCHES + 1).collect()
    if len(stretches) <= FILTERED_STRETCHES:
        near = F.lit(False)
        for path, since, until in stretches:
            upto = F.lit(True) if until is None else F.col("block_no") <= until
            near = near | ((F.col("file_path") == path) & (F.col("block_no") >= since) & upto)
        blocks = blocks.filter(near)
    inside = (F.col("block_no") >= F.col("since")) & (F.col("until").isNull() | (F.col("block_no") <= F.col("until")))
    parts = blocks.select("file_path", "block_no", "text").join(broadcast_bounded(found), "file_path").filter(inside)
    whole = parts.groupBy("file_path", "line_no", "place", "first_start").agg(F.array_sort(F.collect_list(F.struct("block_no", "text"))).alias("parts"))
    text = F.substr(F.array_join("parts.text", ""), F.col("first_start").cast("int") + 1)
    return whole.select("file_path", "line_no", F.split(text, LINE_END, -1)[F.col("place")].alias("line"))
