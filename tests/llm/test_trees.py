"""Periodic runs, hash trees and shards against plain Python."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from bitext.llm import manifest, periodic_runs, sharding
from bitext.llm.ranks import numbered


def all_runs(words):
    """Every run, by trying each period from each start."""
    found = set()
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(6, 4 * q) and not any((start, end + q) == f[:2] for f in found):
                found.add((start, end + q, q))
            start = end + 1
    return sorted(((s, e - s, q) for s, e, q in found), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_at_every_start():
    rng = random.Random(4)
    for i in range(1500):
        words = rng.choices("abc"[:1 + i % 3], k=rng.randrange(60))
        if i % 2:
            unit = rng.choices("abcdef", k=rng.randrange(1, 7))
            words += (unit * 9)[:rng.randrange(40)] + rng.choices("abcxyz", k=rng.randrange(20))
            words = words * rng.choice([1, 1, 4, 5])
        assert periodic_runs.find_runs(words) == all_runs(words), words


def test_prose_falls_apart_before_the_lag_scan():
    words = ("the cat sat on a mat and the dog ran to the end of a road " * 3).split()
    assert list(periodic_runs.segments(words)) == []
    assert list(periodic_runs.segments(["x"] + ["so", "on"] * 4 + ["the"] + ["so", "on"] * 2)) == [(1, 9)]


def test_collapsed_documents(documents):
    docs = documents([(1, "oh " + "ha " * 7 + "end"), (2, None), (3, "\n"), (4, "a b " * 5 + "c c c c c c"), (4, "a b " * 5 + "c c c c c c"),
                      (None, "word " * 30_000), (5, "a b a b a b a")])
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.strongest and tuple(r.strongest), r.collapsed) for r in periodic_runs.collapse_runs(docs).collect()]
    both = (4, [(0, 10, 2), (10, 6, 1)], (10, 6, 1), "a b c")
    assert found == [(1, [(1, 7, 1)], (1, 7, 1), "oh ha end"), (2, [], None, ""), (3, [], None, ""), both, both,
                     (None, [(0, 30_000, 1)], (0, 30_000, 1), "word"), (5, [], None, "a b a b a b a")]
    assert periodic_runs.collapse_runs(documents([])).collect() == []


def test_numbers_follow_the_order_in_each_group(spark):
    rows = [(None if i % 3 else "big", i * 7919 % 1000) for i in range(900)] + [("one", None)]
    found = numbered(spark.createDataFrame(rows, "g string, v long"), "g", ["v"]).collect()
    for group in (None, "big", "one"):
        mine = sorted((r.number, r.v) for r in found if r.g == group)
        assert mine == list(enumerate(sorted((v for g, v in rows if g == group), key=lambda v: v or 0)))
        assert {r.group_rows for r in found if r.g == group} == {len(mine)}


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 256, 257, 300, 4097, 5000])
def test_positions_are_those_of_completion(leaves):
    log, waiting = [], Counter()

    def add(level):
        log.append((level, waiting[level]))
        waiting[level] += 1
        if waiting[level] % 16 == 0 and 16 ** level < leaves:
            add(level + 1)

    for _ in range(leaves):
        add(0)
    for level in range(manifest.top_level(leaves)):  # the last parents have fewer children
        if waiting[level] % 16:
            add(level + 1)
    for place, (level, number) in enumerate(log):
        assert manifest.positions(level, np.array([number]), leaves)[0] == place


def tree_over(digests):
    """Root, and for each digest those beside its path, level by level."""
    beside, level = [[] for _ in digests], list(digests)
    owners = [[i] for i in range(len(digests))]
    while len(level) > 1:
        for k, mine in enumerate(owners):
            run = range(k - k % 16, min(k - k % 16 + 16, len(level)))
            for i in mine:
                beside[i] += [level[j] for j in run if j != k]
        level = [hashlib.sha256("".join(level[k:k + 16]).encode()).hexdigest() for k in range(0, len(level), 16)]
        owners = [sum(owners[k:k + 16], []) for k in range(0, len(owners), 16)]
    return level[0], beside


COLUMNS = ("doc_id", "text", "lang", "source")


def test_manifest_equals_a_tree_in_memory(spark, documents, tmp_path):
    rng = random.Random(2)
    rows = [(i, f"é{i}" if i % 5 else None, "en", "hot") for i in range(4400)] + [(5000 + i, "", None, None) for i in range(18)]
    rows += [(6000, "alone", "x", ""), (7000, "one", "x", "z"), (7000, "one", "x", "z"), (None, "no id", "x", "z")]
    rng.shuffle(rows)
    manifest.write_manifest(documents(rows), f"{tmp_path}/m", COLUMNS, carry=["n_words"])
    proofs = manifest.read_proofs(spark, f"{tmp_path}/m")
    found = proofs.withColumn("back", manifest.folded(proofs["row"]["leaf"], proofs["places"], proofs["siblings"])).collect()

    def leaf(row):
        values = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
        return hashlib.sha256(values.encode()).hexdigest()

    sources = [None, "", "hot", "z"]
    expected, roots, paths = [], [], []
    for source in sources:
        mine = sorted((r for r in rows if r[3] == source), key=lambda r: -1 if r[0] is None else r[0])
        subroot, beside = tree_over([leaf(r) for r in mine])
        roots.append(subroot)
        paths.append(list(zip(mine, beside)))
    root, above = tree_over(roots)
    for subroot, path, upper in zip(roots, paths, above):
        expected += [(row[0], leaf(row), subroot, root, "".join(beside + upper)) for row, beside in path]
    got = [(r["row"].doc_id, r["row"].leaf, r.subroot, r.root, "".join(r.siblings)) for r in found]
    assert Counter(got) == Counter(expected) and all(r.back == root for r in found)


def test_changed_documents_do_not_verify(spark, documents, tmp_path):
    docs = documents([(i, "Text", None, "ab"[i % 2]) for i in range(40)])
    manifest.write_manifest(docs, f"{tmp_path}/m", COLUMNS)
    proofs = manifest.read_proofs(spark, f"{tmp_path}/m")
    changed = docs.replace({"Text": "text"}, subset=["text"]).select("doc_id", manifest.row_digest(COLUMNS).alias("now"))
    joined = proofs.join(changed, proofs["row"]["doc_id"] == changed["doc_id"])
    assert joined.where(manifest.folded(joined["now"], joined["places"], joined["siblings"]) == joined["root"]).count() == 0


def test_manifest_of_nothing(spark, documents, tmp_path):
    manifest.write_manifest(documents([]), f"{tmp_path}/m", COLUMNS)
    assert manifest.read_proofs(spark, f"{tmp_path}/m").collect() == []


def shards(spark, topology, n=20_000):
    return [r[0] for r in spark.range(n).select(sharding.shard_of(sharding.F.col("id"), topology)).collect()]


def test_weights_decide_and_changes_stay_in_their_subtree(spark):
    even = sharding.even_topology(8)
    before = shards(spark, even)
    assert all(abs(n - 2500) < 250 for n in Counter(before).values()) and set(before) == set(range(8))
    grown = shards(spark, sharding.with_new_region(even))
    assert {b for a, b in zip(before, grown) if a != b} == {8} and abs(grown.count(8) - 20_000 / 9) < 250
    heavy = [(*place[:3], 3.0 if place[2] == 5 else 1.0) for place in even]  # shards 4 to 7 share a region
    after = shards(spark, heavy)
    assert abs(after.count(5) - 6000) < 400 and all(b in (4, 5, 6, 7) for a, b in zip(before, after) if a != b)
    idle = [(*place[:3], 0.0 if place[2] == 5 else 1.0) for place in even]
    assert 5 not in shards(spark, idle, 1000)


def test_slots_have_no_gaps(documents):
    rows = [(i, "t") for i in range(500)] + [(None, "a"), (3, "t"), (3, "other")]
    dealt = sharding.deal_documents(documents(rows), sharding.even_topology(8)).collect()
    for shard in {r.shard for r in dealt}:
        mine = sorted((r.slot, r["row"].doc_id or -1) for r in dealt if r.shard == shard)
        assert [s for s, _ in mine] == list(range(len(mine))) and [i for _, i in mine] == sorted(i for _, i in mine)
    assert len({r.shard for r in dealt if r["row"].doc_id == 3}) == 1 and len(dealt) == 503
    assert sharding.deal_documents(documents([]), sharding.even_topology(8)).collect() == []


def test_shards_on_disk_hold_whole_documents(spark, documents, tmp_path):
    docs = documents([(i, f"text {i}", None, "s") for i in range(100)])
    sharding.write_shards(docs, sharding.even_topology(8), f"{tmp_path}/out")
    back = spark.read.parquet(f"{tmp_path}/out")
    assert back.select("row.*").exceptAll(docs).count() == 0 and back.count() == 100
    assert back.where(back["shard"] != sharding.shard_of(back["row"]["doc_id"], sharding.even_topology(8))).count() == 0
