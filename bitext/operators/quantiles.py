"""Exact, interpolated quantiles without holding a group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which a hot group (a corpus holding a third of the rows)
cannot afford.  Here the values are counted per distinct value, range
partitioned on ``(group, value)`` so that a hot group spans many tasks, ranked
with per-partition prefix sums, and only the order statistics each quantile
needs are looked up.  Quantile ``q`` of ``n`` values is the linear
interpolation between the order statistics at ``floor((n-1)q)`` and
``ceil((n-1)q)`` (0-based), as in the usual "linear" method.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bitext.session import broadcast_bounded, cut_lineage


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    probs: Mapping[str, float],
    value_col: str = "value",
) -> DataFrame:
    """One row per group with at least one non-null value: the group columns
    and one double column per entry of ``probs`` (name -> probability)."""
    group_cols = list(group_cols)
    vals = df.filter(F.col(value_col).isNotNull()).select(
        *group_cols, F.col(value_col).cast("double").alias("_v")
    )
    counted = vals.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_m"))
    ordered = counted.repartitionByRange(*group_cols, "_v").withColumn("_pid", F.spark_partition_id())
    # Partition ids must not change between the two uses below.
    ordered = cut_lineage(ordered)

    chunk = ordered.groupBy("_pid", *group_cols).agg(F.sum("_m").alias("_chunk_n"))
    by_group = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    chunk = chunk.withColumns(
        {
            "_offset": F.coalesce(
                F.sum("_chunk_n").over(by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
            "_n": F.sum("_chunk_n").over(by_group),
        }
    )
    chunk = broadcast_bounded(chunk)

    within = Window.partitionBy("_pid", *group_cols).orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = ordered.withColumn("_before", F.coalesce(F.sum("_m").over(within), F.lit(0)))
    ranked = ranked.join(chunk.select("_pid", *group_cols, "_offset"), ["_pid", *group_cols])
    ranked = ranked.withColumn("_start", F.col("_offset") + F.col("_before"))

    sizes = chunk.select(*group_cols, "_n").dropDuplicates(group_cols) if group_cols else chunk.select("_n").limit(1)
    targets = sizes.select(
        *group_cols,
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("name"), F.lit(float(q)).alias("q")) for name, q in probs.items()])
        ).alias("t"),
        "_n",
    ).select(*group_cols, "t.name", "t.q", ((F.col("_n") - 1) * F.col("t.q")).alias("_pos"))
    targets = targets.withColumns({"_lo": F.floor("_pos"), "_hi": F.ceil("_pos")})
    targets = targets.select(
        *group_cols, "name", "_pos", F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_k")
    )
    targets = targets.select(*[F.col(g).alias(f"_t_{g}") for g in group_cols], "name", "_pos", "_k")
    targets = broadcast_bounded(targets)
    ranked = ranked.select(*group_cols, "_v", "_m", "_start")

    cond = [F.col(g).eqNullSafe(F.col(f"_t_{g}")) for g in group_cols]
    cond += [F.col("_k") >= F.col("_start"), F.col("_k") < F.col("_start") + F.col("_m")]
    hits = ranked.join(targets, cond).select(*group_cols, "name", "_pos", "_k", "_v")
    per_target = hits.groupBy(*group_cols, "name", "_pos").agg(
        F.min_by("_v", "_k").alias("_lo_v"), F.max_by("_v", "_k").alias("_hi_v")
    )
    per_target = per_target.withColumn(
        "_q", F.col("_lo_v") + (F.col("_hi_v") - F.col("_lo_v")) * (F.col("_pos") - F.floor("_pos"))
    )
    aggs = [F.max(F.when(F.col("name") == name, F.col("_q"))).alias(name) for name in probs]
    if group_cols:
        return per_target.groupBy(*group_cols).agg(*aggs)
    return per_target.agg(*aggs)
