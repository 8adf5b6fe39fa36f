"""Links between texts: candidate pairs from shared keys, and classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitext.llm.tables import saved


def led_pairs(members: DataFrame, leaders: DataFrame | None = None) -> DataFrame:
    """``bucket, node, a, b, crowded``: every other member of a bucket paired with
    its leader, ``a`` being the smaller of the two; ``crowded`` buckets hold more
    than one to compare.  ``leaders`` (``bucket, chosen``) are texts from outside
    that lead; in other buckets one is drawn by hash, so
    texts that share several buckets meet under different leaders.
    Both sides are plain shuffles, which Spark splits where a bucket is large."""
    drawn = F.min(F.struct(F.xxhash64("bucket", "node"), F.col("node").alias("leader")))
    found = members.groupBy("bucket").agg(drawn.alias("drawn"), F.count("*").alias("n"))
    if leaders is None:
        found = found.select("bucket", "drawn.leader", (F.col("n") - 1).alias("others"))
    else:
        inside = F.col("chosen").isNull()
        found = found.join(leaders, "bucket", "left").select(
            "bucket", F.coalesce("chosen", "drawn.leader").alias("leader"), (F.col("n") - inside.cast("int")).alias("others"))
    pairs = members.join(found.where("others > 0").select("bucket", "leader", (F.col("others") > 1).alias("crowded")), "bucket").where("leader != node")
    return pairs.select("bucket", "node", F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b"), "crowded")


def connected(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links`` (``a, b``), the label being the
    smallest node that it is linked with directly or through others.

    Each round takes the least label among neighbours and then that label's own
    label, so long chains halve."""
    both = saved(links.union(links.select("b", "a")).toDF("node", "other").distinct(), "links")
    labels = saved(both.groupBy("node").agg(F.min("other").alias("label")).select("node", F.least("node", "label").alias("label")), "labels")
    while True:
        near = both.join(labels.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.toDF("label", "further")
        after = saved(lower.join(jump, "label").select("node", "old", F.least("label", "further").alias("label")), "labels")
        labels = after.select("node", "label")
        if after.where("old != label").isEmpty():
            return labels
