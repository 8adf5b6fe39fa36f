"""A hash tree over a collection, with a proof for every document.

Every document is a leaf.  The leaves of a source, by id, form a tree: up to
``FANOUT`` consecutive nodes share a parent, whose digest is that of theirs in a
row.  The roots of all sources form a tree of the same kind, so one root stands
for the whole collection, and a document with the digests beside its path to the
root proves that it belongs there unchanged.

Nodes are kept as a log in postorder, the order in which they are complete when
leaves arrive one by one.  Builders work apart, each on an aligned block of
``FANOUT ** HEIGHT`` nodes: how many nodes come before one follows from the sizes
of full subtrees alone, so a builder knows the place of each node that it writes,
and a reader the places of all siblings, without an index.  The tops of the blocks
are the next builders' leaves, so a tree of any size takes a few passes, each far
smaller than the one before."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.llm.ranks import numbered

BITS = 4
FANOUT = 1 << BITS
HEIGHT = 3
DIGEST = 64

NODES = "tree string, leaves long, level int, number long, position long, root boolean, digest string"
PROOF = "tree string, number long, subroot string, root string, places array<int>, siblings array<string>"


def row_digest(columns: Sequence[str]) -> Column:
    """Digest of a row: SHA-256 of its columns' values in decimal or as text, each
    behind its length in bytes and a colon; null is a dash."""
    def told(name: str) -> Column:
        value = F.col(f"`{name}`").cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(told, columns)), 256)


def joint_digest(digests: Sequence[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def top_level(leaves: int) -> int:
    """Level of the root over so many leaves; leaves are level 0."""
    level = 0
    while FANOUT ** level < leaves:
        level += 1
    return level


def positions(level: int, numbers: np.ndarray, leaves: int) -> np.ndarray:
    """Places in the log of nodes of one level, counted from 0 there.

    Before a node stand all nodes of lower levels over its last leaf or earlier
    ones, and the finished nodes of higher levels."""
    last = np.minimum((numbers + 1) << BITS * level, leaves)
    lower = sum(-(-last >> BITS * k) for k in range(level + 1))
    return lower - 1 + sum(numbers >> BITS * (k - level) for k in range(level + 1, top_level(leaves) + 1))


def _append_nodes(leaves: DataFrame, log: str) -> DataFrame:
    """Build all trees over ``leaves`` (``tree, leaves, number, digest``) and
    return the log."""
    def builder(base: int):
        def build(table: pa.Table) -> pa.Table:
            table = table.sort_by("number")
            tree, n, first = (table[c][0].as_py() for c in ("tree", "leaves", "number"))
            digests, top, rows = table["digest"].to_pylist(), top_level(n), []
            for level in range(base, min(base + HEIGHT, top) + 1):
                if level > base:
                    digests = [joint_digest(digests[i:i + FANOUT]) for i in range(0, len(digests), FANOUT)]
                if level > base or base == 0:
                    numbers = (first >> BITS * (level - base)) + np.arange(len(digests))
                    places = positions(level, numbers, n)
                    rows += [(tree, n, level, *row) for row in zip(numbers.tolist(), places.tolist(), [level == top] * len(digests), digests)]
            rows.sort(key=lambda row: row[4])
            kinds = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.string()]
            names = [c.split()[0] for c in NODES.split(", ")]
            return pa.table([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 7, kinds)], names)

        return build

    spark, base = leaves.sparkSession, 0
    while True:
        block = F.shiftright("number", BITS * HEIGHT)
        built = leaves.select("tree", "leaves", "number", "digest").groupBy("tree", block).applyInArrow(builder(base), NODES)
        built.write.mode("append" if base else "error").parquet(log)
        nodes = spark.read.schema(NODES).parquet(log)
        base += HEIGHT
        leaves = nodes.where((F.col("level") == base) & ~F.col("root"))
        if leaves.isEmpty():
            return nodes


def _proofs(nodes: DataFrame, above: DataFrame, members: DataFrame) -> DataFrame:
    """``PROOF`` and ``row`` for each of ``members`` (``tree, number, row``), the
    leaves of the trees in ``nodes``.  ``above`` continues every tree's path from
    its root (``tree, subroot, root, places, siblings``; null for the tree's own
    root)."""
    row_type = members.schema["row"].dataType.simpleString()
    height = nodes.agg(F.max("level")).first()[0] or 0
    own = nodes.where("root").select("tree", "leaves", "digest")
    heads = own.join(above, "tree").select(
        "tree", "leaves", *[F.coalesce(c, "digest").alias(c) for c in ("subroot", "root")], "places", "siblings")
    path = F.struct("subroot", "root", "places", "siblings").alias("path")

    def prover(base: int):
        def prove(block: pa.Table, log: pa.Table) -> pa.Table:
            known = dict(zip(log["position"].to_pylist(), log["digest"].to_pylist()))
            head = next(p for p in log["path"].to_pylist() if p)
            n = log["leaves"][0].as_py()
            levels = range(base, min(base + HEIGHT, top_level(n)))
            families: dict[tuple[int, int], str] = {}
            places, siblings = [], []
            for number in block["number"].to_pylist():
                at, beside = [], []
                for level in levels:
                    node = number >> BITS * (level - base)
                    family = node >> BITS
                    if (level, family) not in families:
                        here = np.arange(family << BITS, min((family + 1) << BITS, -(-n >> BITS * level)))
                        families[level, family] = "".join(known[p] for p in positions(level, here, n).tolist())
                    cut = DIGEST * (node % FANOUT)
                    at.append(node % FANOUT)
                    beside.append(families[level, family][:cut] + families[level, family][cut + DIGEST:])
                places.append(at + head["places"])
                siblings.append(beside + head["siblings"])
            size = block.num_rows
            return pa.table([
                block["tree"], block["number"], pa.array([head["subroot"]] * size, pa.string()), pa.array([head["root"]] * size, pa.string()),
                pa.array(places, pa.list_(pa.int32())), pa.array(siblings, pa.list_(pa.string())), block["row"],
            ], ["tree", "number", "subroot", "root", "places", "siblings", "row"])

        return prove

    upper = None
    for base in reversed(range(0, max(height, 1), HEIGHT)):
        taller = F.col("leaves") > (FANOUT ** base if base else 0)
        ends = heads.where(taller & (F.col("leaves") <= FANOUT ** (base + HEIGHT)))
        paths = ends.select("tree", "leaves", F.lit(0).cast("long").alias("block"), path)
        if upper is not None:
            sizes = own.select("tree", "leaves")
            paths = paths.unionByName(upper.join(sizes, "tree").select("tree", "leaves", F.col("number").alias("block"), path))
        block = F.expr(f"shiftright(number, {BITS} * ({base + HEIGHT} - level))").alias("block")
        log = nodes.where(taller & F.col("level").between(base, base + HEIGHT - 1)).select("tree", "leaves", block, "position", "digest")
        log = log.unionByName(paths, allowMissingColumns=True)
        rows = members if base == 0 else nodes.where(taller & (F.col("level") == base)).select("tree", "number", F.lit(None).cast(row_type).alias("row"))
        # New names for columns that both sides may take from the same log.
        rows = rows.select(*[F.col(c).alias(c) for c in rows.columns], F.shiftright("number", BITS * HEIGHT).alias("block"))
        upper = rows.groupBy("tree", "block").cogroup(log.groupBy("tree", "block")).applyInArrow(prover(base), f"{PROOF}, row {row_type}")
    return upper


def write_manifest(docs: DataFrame, folder: str, columns: Sequence[str], doc_id: str = "doc_id", source: str = "source",
                   carry: Sequence[str] = ()) -> None:
    """Write the hash trees of ``docs`` to a new ``folder``: ``leaves`` (a row per
    document with its id, digest over ``columns`` and the columns in ``carry``),
    ``nodes`` (the log of each source's tree) and ``sources`` (that of the tree
    over them, sources in byte order, null first).

    Documents of a source go by id, null first, then by digest; repeated rows are
    leaves of their own.  An empty table gives an empty manifest.  Texts are read
    once and never exchanged, only their digests."""
    spark = docs.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`").cast("string")), F.lit(""))
    row = F.struct(F.col(f"`{doc_id}`").alias("doc_id"), row_digest(columns).alias("leaf"), *[F.col(f"`{c}`") for c in carry])
    docs.select(tree.alias("tree"), row.alias("row")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows").select("tree", "row", "row.doc_id", F.col("row.leaf").alias("digest"))
    leaves = numbered(rows, "tree", ["doc_id", "digest"]).withColumnRenamed("group_rows", "leaves")
    leaves.select("tree", "leaves", "number", "digest", "row").write.parquet(f"{folder}/leaves")
    nodes = _append_nodes(spark.read.parquet(f"{folder}/leaves"), f"{folder}/nodes")
    roots = nodes.where("root").select(F.lit("").alias("all"), "tree", "digest")
    sources = numbered(roots, "all", ["tree"]).select(
        F.col("all").alias("tree"), F.col("group_rows").alias("leaves"), "number", "digest", F.struct("tree").alias("row"))
    sources.write.parquet(f"{folder}/source_leaves")
    _append_nodes(spark.read.parquet(f"{folder}/source_leaves"), f"{folder}/sources")


def read_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for every document of a manifest: ``row`` (its id, leaf digest and
    carried columns), ``subroot`` (of its source), ``root``, and for each level from
    the leaf up ``places`` (its place among the nodes of one parent) and
    ``siblings`` (the digests of the others, in a row)."""
    top = spark.read.schema(NODES).parquet(f"{folder}/sources")
    none = spark.createDataFrame([("", None, None, [], [])], "tree string, subroot string, root string, places array<int>, siblings array<string>")
    sources = _proofs(top, none, spark.read.parquet(f"{folder}/source_leaves").select("tree", "number", "row"))
    above = sources.select("row.tree", F.lit(None).cast("string").alias("subroot"), "root", "places", "siblings")
    nodes = spark.read.schema(NODES).parquet(f"{folder}/nodes")
    members = spark.read.parquet(f"{folder}/leaves").select("tree", "number", "row")
    return _proofs(nodes, above, members).select("row", "subroot", "root", "places", "siblings")


def folded(leaf: Column, places: Column, siblings: Column) -> Column:
    """The root that a leaf digest leads to beside the given siblings.  It equals
    the manifest's root only for the document as it was."""
    def parent(digest: Column, step: Column) -> Column:
        cut = step["place"] * DIGEST
        return F.sha2(F.concat(F.substr(step["others"], F.lit(1), cut), digest, F.substr(step["others"], cut + 1)), 256)

    steps = F.zip_with(places, siblings, lambda p, s: F.struct(p.alias("place"), s.alias("others")))
    return F.aggregate(steps, leaf, parent)
