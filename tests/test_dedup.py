"""Exact duplicates, MinHash signatures, the exact similarity join and the
greedy near-duplicate gate, against brute-force statements."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import model
from bitext.operators import neardup
from bitext.operators.dedup import mark_exact_duplicates


def test_exact_duplicates_first_occurrence(spark):
    df = spark.createDataFrame([(0, "a"), (1, "A"), (2, "a"), (3, None), (4, None)], "i long, t string")
    got = mark_exact_duplicates(df, ["t"], ["i"]).orderBy("i").select("exact_duplicate_seen").collect()
    assert [r[0] for r in got] == [False, False, True, False, True]


def _sets(spark, rows):
    return spark.createDataFrame(rows, "i long, t string").withColumn("ws", neardup.word_set("t"))


def test_gate_keeps_first_of_copies(spark):
    df = _sets(spark, [(0, "red blue"), (1, "Blue, red red!")])
    got = neardup.greedy_gate(df, ["i"]).orderBy("i").collect()
    assert [(r["passed"], r["min_hash_similarity"]) for r in got] == [(True, 0.0), (False, 1.0)]


def test_gate_is_not_transitive(spark):
    # A~B (J=0.8) and B~C (J=0.8) but A and C share less: A and C stay.
    a = "w1 w2 w3 w4 w5 w6 w7 w8"
    b = "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10"
    c = "w3 w4 w5 w6 w7 w8 w9 w10"
    df = _sets(spark, [(0, a), (1, b), (2, c)])
    got = neardup.greedy_gate(df, ["i"]).orderBy("i").collect()
    assert [r["passed"] for r in got] == [True, False, True]
    assert got[1]["min_hash_similarity"] == pytest.approx(0.8)


def test_empty_sets_are_equal(spark):
    df = _sets(spark, [(0, "!!"), (1, "hello"), (2, "...")])
    got = neardup.greedy_gate(df, ["i"]).orderBy("i").collect()
    assert [r["passed"] for r in got] == [True, True, False]


def test_pair_gate_untranslated_pair_rejects_itself(spark):
    pairs = spark.createDataFrame(
        [("d", 0, "the same words here", "the same words here"), ("d", 1, "one two", "uno dos")],
        "dataset_id string, index long, text1 string, text2 string",
    )
    got = neardup.pair_gate(pairs).orderBy("index").collect()
    assert [r["passed"] for r in got] == [False, True]
    assert got[0]["min_hash_similarity2"] == 1.0 and got[0]["min_hash_similarity1"] == 0.0


def _line_sets(folder):
    rows = duckdb.sql(f"SELECT file_path, line_no, line FROM '{folder}/corpus_lines.parquet'").fetchall()
    return {(fp, ln): model.word_set(line) for fp, ln, line in rows}


def _jaccard(a, b):
    if not a and not b:
        return 1.0
    inter = len(a & b)
    return inter / (len(a) + len(b) - inter)


def test_minhash_ignores_order_case_and_repeats(spark):
    df = spark.createDataFrame([("Red blue, red",), ("BLUE red",)], "t string")
    s = df.select(neardup.minhash_signature(neardup.word_set("t")).alias("s")).collect()
    assert s[0]["s"] == s[1]["s"]
    empty = spark.createDataFrame([("!!",)], "t string").select(
        neardup.minhash_signature(neardup.word_set("t")).alias("s")).first()["s"]
    assert empty == [neardup.PRIME] * 128


def test_hot_keys_split_gives_same_marks(spark):
    from bitext.operators.skew import salted_join

    rows = [(i, "boiler" if i % 3 else f"t{i % 7}") for i in range(400)]
    df = spark.createDataFrame(rows, "i long, t string")
    want = {r["i"]: r["exact_duplicate_seen"] for r in mark_exact_duplicates(df, ["t"], ["i"]).collect()}
    per_key = df.groupBy("t").agg(F.min("i").alias("first"), F.count(F.lit(1)).alias("n"))
    joined = salted_join(df, per_key, ["t"], "n", [F.col("i")], hot_rows=10, buckets=8)
    got = {r["i"]: r["i"] != r["first"] for r in joined.collect()}
    assert got == want and len(got) == 400
    assert want[1] is False and want[2] is True


def test_more_hot_keys_than_fit_a_broadcast(spark, monkeypatch):
    from bitext.operators import skew

    monkeypatch.setattr(skew, "MOST_HOT", 3)
    df = spark.createDataFrame([(i, f"t{i % 5}" if i % 2 else "hot") for i in range(200)], "i long, t string")
    per_key = df.groupBy("t").agg(F.max("i").alias("last"), F.count(F.lit(1)).alias("n"))
    joined = skew.salted_join(df, per_key, ["t"], "n", [F.col("i")], hot_rows=10, buckets=4).collect()
    assert len(joined) == 200 and {r["last"] for r in joined if r["t"] == "hot"} == {198}


def _sequential(sets, threshold=0.7):
    """Verdict and similarity of each set in turn."""
    kept, index, out = [], defaultdict(set), []
    for ws in sets:
        best = max((_jaccard(ws, kept[k]) for k in set().union(*(index[w] for w in ws))), default=0.0)
        out.append((best < threshold, 0.0 if best < threshold else round(best, 9)))
        if best < threshold:
            for w in ws:
                index[w].add(len(kept))
            kept.append(ws)
    return out


def _judged(spark, sets):
    df = spark.createDataFrame([(i, sorted(ws)) for i, ws in enumerate(sets)], "i long, ws array<string>")
    return [(r["passed"], round(r["min_hash_similarity"], 9)) for r in neardup.greedy_gate(df, ["i"]).orderBy("i").collect()]


def test_long_chain_settles_in_few_rounds(spark, monkeypatch):
    # Each text shares ten of its twelve words with the next one.
    sets = [frozenset(f"w{k}" for k in range(2 * i, 2 * i + 12)) for i in range(10_000)]
    rounds, cut = [], neardup.cut_lineage
    monkeypatch.setattr(neardup, "cut_lineage", lambda df: rounds.append(1) or cut(df))
    edges = spark.range(9_999).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    rejected = neardup.settle_in_order(edges, block=1_000)
    assert {r[0] for r in rejected.collect()} == set(range(1, 10_000, 2))
    assert len(rounds) <= 2 * 20
    assert _judged(spark, sets) == _sequential(sets)


def test_variants_of_a_template_do_not_meet_each_other(spark):
    shared = [f"s{k}" for k in range(20)]
    variants = [frozenset([*shared[:10 + i % 11], f"a{i % 300}", f"b{i}"]) for i in range(20_000)]
    early = frozenset([*shared[:8], "x", "y"])
    sets = [early, *variants[:50], frozenset(["own", "words"]), *variants[50:]]
    ids = neardup.distinct_sets(spark.createDataFrame([(sorted(ws),) for ws in variants], "ws array<string>"))
    ordered = neardup.order_words(ids)
    left = ordered.join(neardup.thin_crowds(ordered, 0.7), "sid", "left_anti")
    assert neardup._similar(left, left, 0.7, within=True).count() < 2_000
    assert _judged(spark, sets) == _sequential(sets)


def test_random_sets_equal_the_sequential_pass(spark):
    rng = random.Random(6)
    base = [rng.sample(range(60), 9) for _ in range(12)]
    sets = [frozenset(map(str, rng.sample(b, 8) + rng.sample(range(60), rng.randrange(3)))) for b in rng.choices(base, k=1500)]
    assert _judged(spark, sets) == _sequential(sets)


def _keys(sets, threshold, frequent):
    """The keys of each set of word numbers."""
    held_by = Counter(w for ws in sets for w in ws)
    sizes = Counter(map(len, sets))
    keys = neardup.SharedWordKeys({w: n for w, n in held_by.items() if n >= frequent}, sizes, threshold, frequent)
    return [set(k["keys"]) for k in keys(pa.array([sorted(ws) for ws in sets], pa.list_(pa.int64()))).to_pylist()]


@pytest.mark.parametrize("threshold", [0.4, 0.7, 0.75, 0.9])
def test_similar_sets_share_a_key(threshold):
    rng = random.Random(3)
    base = [rng.sample(range(80), rng.randrange(1, 40)) for _ in range(40)]
    sets = list({frozenset(rng.sample(b, max(1, len(b) - rng.randrange(4))) + rng.sample(range(80), rng.randrange(3))) for b in base * 15})
    keys = _keys(sets, threshold, 2)
    similar = [(i, j) for i in range(len(sets)) for j in range(i) if _jaccard(sets[i], sets[j]) >= threshold]
    assert len(similar) > 100 and all(keys[i] & keys[j] for i, j in similar)


def test_few_sets_share_a_key_in_a_large_corpus():
    # Every word is frequent: with single words as keys, a set would meet hundreds of others at each.
    rng = random.Random(4)
    for count in (2_000, 20_000):
        sets = list({frozenset(rng.sample(range(400), 10)) for _ in range(count)})
        groups = Counter(k for keys in _keys(sets, 0.7, 16) for k in keys)
        assert sum(n * n for n in groups.values()) < 2 * 16 * sum(groups.values())


def test_long_texts_of_common_words_are_told_apart_before_words_travel(spark):
    # A sketch of 64 bits is full for all of these texts.
    rng = random.Random(9)
    sets = [rng.sample(range(400), 120) for _ in range(600)]
    sets += [s[:-5] for s in sets[:20]]
    ids = neardup.distinct_sets(spark.createDataFrame([(sorted(map(str, s)),) for s in sets], "ws array<string>"))
    ordered = neardup.order_words(ids)
    assert 20 <= neardup._candidates(ordered, ordered, 0.7, within=True).count() < 40
    assert neardup._similar(ordered, ordered, 0.7, within=True).count() == 20


def test_saved_word_sets_take_little_more_than_their_text(spark):
    rng = random.Random(8)
    texts = [" ".join(sorted({f"w{rng.randrange(5_000)}" for _ in range(40)})) for _ in range(2_000)]
    sets = spark.createDataFrame([(t.split(" "),) for t in texts], "ws array<string>")

    def stored():
        folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
        return sum(f.stat().st_size for f in folder.rglob("part-*"))

    neardup.cut_lineage(sets.limit(0))  # names the folder
    before = stored()
    saved = neardup.distinct_sets(sets)
    assert stored() - before < 2 * sum(map(len, texts))
    assert {" ".join(r.ws) for r in saved.collect()} == set(texts)
