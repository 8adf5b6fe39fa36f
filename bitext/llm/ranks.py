"""Places of rows in their group, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bitext.llm.tables import saved


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``number``, the place of a row in its group from 0, and
    ``group_rows``, the size of that group.

    Rows are range-partitioned by group and order, so a large group spans many
    tasks; each part's rows follow those of the parts before it.  Null is a
    group of its own and comes first in any order.  Rows equal in all ``order``
    columns follow each other in any order.  ``rows`` is read twice: save it
    first if it is dear to compute."""
    keys = [F.col("row")[c] for c in (group, *order)]
    whole_rows = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    placed = saved(whole_rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("at", 33)
    parts = placed.groupBy(keys[0].alias("key"), part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("here"))
    whole = Window.partitionBy("key")
    before = F.coalesce(F.sum("here").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("key", "part", (before - F.col("first")).alias("shift"), F.sum("here").over(whole).alias("group_rows"))
    joined = placed.join(parts, keys[0].eqNullSafe(F.col("key")) & (part == F.col("part")))
    return joined.select("row.*", (F.col("at") + F.col("shift")).alias("number"), "group_rows")
