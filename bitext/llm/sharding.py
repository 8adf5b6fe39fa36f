"""Dealing documents to shards that stand in racks of regions.

A document descends a tree of weights: it draws a region, in it a rack, in that a
shard.  At each step every child gets a number hashed from the document's id and
the child's name and spread so that heavier children tend to get lower ones; the
lowest is taken.  A child's number depends on no other child.  So a changed weight
moves documents only between its subtree and the rest, and within it, never between
other regions; and a new region takes documents only into itself."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bitext.llm.ranks import numbered
from bitext.llm.tables import let, saved

#: Region, rack, shard and weight of each shard.
Topology = list[tuple[str, str, int, float]]

_SHARD = "struct<name:string,weight:double,shard:int>"
_TREE = f"array<struct<name:string,weight:double,racks:array<struct<name:string,weight:double,shards:array<{_SHARD}>>>>>"


def even_topology(shards: int, per_rack: int = 2, racks_per_region: int = 2) -> Topology:
    """Shards of equal weight, filled into racks and regions in turn."""
    return [(f"region {i // (per_rack * racks_per_region)}", f"rack {i // per_rack}", i, 1.0) for i in range(shards)]


def with_new_region(topology: Topology) -> Topology:
    """One more shard of weight 1, in a region of its own."""
    shard = 1 + max((s for _, _, s, _ in topology), default=-1)
    return [*topology, (f"region of shard {shard}", f"rack of shard {shard}", shard, 1.0)]


def _tree(topology: Topology) -> Column:
    """The weights as one constant.  Shards of weight 0 get no documents."""
    regions: dict[str, dict[str, list[dict]]] = {}
    for region, rack, shard, weight in topology:
        if weight > 0:
            racks = regions.setdefault(region, {})
            racks.setdefault(rack, []).append({"name": f"{region}/{rack}/{shard}", "weight": weight, "shard": shard})
    if not regions:
        raise ValueError("no shard has a weight above 0")

    def weight(nodes: list[dict]) -> float:
        return sum(n["weight"] for n in nodes)

    tree = []
    for region, racks in regions.items():
        inner = [{"name": f"{region}/{rack}", "weight": weight(shards), "shards": shards} for rack, shards in racks.items()]
        tree.append({"name": region, "weight": weight(inner), "racks": inner})
    return F.from_json(F.lit(json.dumps(tree)), _TREE)


def shard_of(doc_id: Column, topology: Topology) -> Column:
    """Shard of a document by its id alone; null is an id like any other."""
    key = F.coalesce(doc_id.cast("string"), F.lit(""))

    def drawn(children: Column) -> Column:
        def draw(child: Column) -> Column:
            share = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) * F.lit(2.0 ** -53)
            return F.struct((-F.log(share) / child["weight"]).alias("draw"), child.alias("child"))

        return F.array_min(F.transform(children, draw))["child"]

    return let(drawn(_tree(topology)), lambda region: let(drawn(region["racks"]), lambda rack: drawn(rack["shards"])["shard"]))


def deal_documents(docs: DataFrame, topology: Topology, doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``row`` (its columns), ``shard`` and ``slot``,
    its place in the shard from 0, by id, null first.

    Rows of equal id share a shard and go by a hash of their columns.  Leave long
    texts out of ``docs``: slots need an exchange of its rows."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{doc_id}`").alias("id"))
    placed = rows.select("row", "id", F.xxhash64("row").alias("hash"), shard_of(F.col("id"), topology).alias("shard"))
    found = numbered(saved(placed, "dealt"), "shard", ["id", "hash"])
    return found.select("row", "shard", F.col("number").alias("slot"))


def write_shards(docs: DataFrame, topology: Topology, folder: str, doc_id: str = "doc_id") -> None:
    """Write whole documents to a new ``folder``: one subfolder for each shard, files
    and rows by id, so that a large shard is written by many tasks.  The documents are in
    the column ``row``."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), shard_of(F.col(f"`{doc_id}`"), topology).alias("shard"))
    key = F.col("row")[doc_id]
    rows.repartitionByRange("shard", key).sortWithinPartitions("shard", key).write.partitionBy("shard").parquet(folder)
