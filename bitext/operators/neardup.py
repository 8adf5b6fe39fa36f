"""Near-duplicate detection over word sets.

A text's word set is the distinct words of its ``dedup_key``.  Similarity is
Jaccard, |A∩B| / |A∪B|; two empty sets count as equal.

* ``minhash_signatures``: ``num_perm`` minima of seeded universal hashes
  over the word set, for estimates and banding elsewhere.
* ``similar_set_pairs``: every pair of distinct non-empty word sets with
  Jaccard >= threshold, exactly.  Candidates come from prefix filtering
  (Chaudhuri, Ganti and Kaushik, ICDE 2006; Bayardo, Ma and Srikant, WWW
  2007): with the words of every set in one global order, rarest first, two
  sets reaching the threshold share a word near the beginning of both.  Of
  words that many sets hold, two or more must be shared (Wang, Li and Feng,
  SIGMOD 2012), so the groups of the join stay small in large corpora; sizes and
  bit sketches (Sandes, Teodoro and Melo, 2020) drop pairs that cannot reach the
  threshold before any word array is compared, and the Jaccard of each
  remaining candidate is computed exactly.
* ``greedy_gate``: in a given order, reject an item whose word set reaches
  the threshold with an earlier *retained* item.  Items sharing a word set
  are one node (at most its first item survives), so the work is on distinct
  sets.  The variants of a frequent template meet its first retained text only
  (``thin_crowds``); the rest of the similarity graph is decided in blocks of
  the order (``settle_in_order``).  The result is that of a sequential pass.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bitext.functions.text import dedup_key
from bitext.operators.skew import salted_join
from bitext.session import broadcast_bounded, cut_lineage

# Mersenne prime 2^31 - 1: hashes and coefficients are reduced modulo it so
# that a * x + b fits in a signed 64-bit integer.
PRIME = (1 << 31) - 1
DEFAULT_NUM_PERM = 128
DEFAULT_THRESHOLD = 0.7
DEFAULT_SEED = 1
# Words seen in at least this many distinct sets are ordered by frequency;
# rarer words all sort before them, by hash.
FREQUENT_WORD_SETS = 64
# So many frequent words are sent to every task.
MOST_FREQUENT = 100_000
# So many texts that share their least hashed word may be a template's variants.
CROWD = 100
# So many ids are sent to a table rather than the table to them.
FEW_IDS = 1_000_000
# Turns at crowds that may settle little before pairs are looked for after all.
IDLE_TURNS = 2
# Bits of the map that tells long word sets apart, and the size from which sets have one.
MAP_BITS = 1024
MAPPED_SIZE = 12
# Similarity edges that one task settles in one walk.
BLOCK_EDGES = 1_000_000
# Guards ceil(t * n) against rounding up past an integer.
_EPS = 1e-9


def word_set(text: Column | str) -> Column:
    """Distinct non-empty words of the text's dedup key, sorted by code point."""
    words = F.split(dedup_key(text), " ")
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w != "")))


def words_text(ws: Column | str) -> Column:
    """A word set written as its sorted words joined by one space."""
    return F.array_join(F.col(ws) if isinstance(ws, str) else ws, " ")


def text_words(text: Column | str) -> Column:
    """The word set that ``words_text`` wrote.  Shuffles and checkpoints hold word sets
    as text, which takes about a third of the space of an array of words."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, " "))


def text_id(text: Column | str) -> Column:
    """Half of a text's SHA-256, which stands for it where texts are only matched."""
    return F.substring(F.unhex(F.sha2(F.col(text) if isinstance(text, str) else text, 256)), 1, 16)


def _few(ids: DataFrame) -> DataFrame:
    """Ids to filter a large table with, which stays where it is if they are few."""
    return broadcast_bounded(ids, FEW_IDS)


def _saved(sets: DataFrame) -> DataFrame:
    """``sets`` materialised, with ``ws`` kept as text."""
    return cut_lineage(sets.withColumn("ws", words_text("ws"))).withColumn("ws", text_words("ws"))


def minhash_coefficients(num_perm: int = DEFAULT_NUM_PERM, seed: int = DEFAULT_SEED) -> list[tuple[int, int]]:
    """``num_perm`` pairs (a, b) with 1 <= a < PRIME and 0 <= b < PRIME."""
    rng = np.random.default_rng(seed)
    a = rng.integers(1, PRIME, size=num_perm)
    b = rng.integers(0, PRIME, size=num_perm)
    return [(int(x), int(y)) for x, y in zip(a, b)]


def minhash_signature(ws: Column | str, num_perm: int = DEFAULT_NUM_PERM, seed: int = DEFAULT_SEED) -> Column:
    """Signature of a word set: for each (a, b), the minimum over its words
    of (a * h(w) + b) mod PRIME, with h a 64-bit hash reduced mod PRIME.
    The empty set gives PRIME in every slot.  Words are hashed by Spark; the
    minima of a whole Arrow batch are taken slot by slot."""
    col = F.col(ws) if isinstance(ws, str) else ws
    coeffs = minhash_coefficients(num_perm, seed)

    @F.arrow_udf("array<bigint>")
    def minima(hashes: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(hashes), 0).to_numpy()
        words = hashes.flatten().to_numpy(zero_copy_only=False)
        slots = np.full((len(sizes), num_perm), PRIME, np.int64)
        filled = sizes > 0
        if filled.any():
            starts = (np.cumsum(sizes) - sizes)[filled]
            for k, (a, b) in enumerate(coeffs):
                slots[filled, k] = np.minimum.reduceat((a * words + b) % PRIME, starts)
        ends = pa.array(np.arange(len(sizes) + 1) * num_perm, pa.int32())
        return pa.ListArray.from_arrays(ends, pa.array(slots.ravel()), mask=hashes.is_null())

    return minima(F.transform(col, lambda w: F.pmod(F.xxhash64(w), F.lit(PRIME))))


def _least_shared(sizes: int | Column, threshold: float) -> int | Column:
    """Words that two sets of ``sizes`` words in all must share."""
    least = sizes * (threshold / (1.0 + threshold)) - _EPS
    return F.ceil(least) if isinstance(least, Column) else math.ceil(least)


def _size_class(n: int) -> int:
    return n.bit_length() - 1


class SharedWordKeys:
    """Keys of a word set, such that two different sets reaching the threshold
    have one in common.

    With the words of every set in one order, rarest first, the first words that
    two similar sets share stand near the beginning of both.  A key is the first
    shared word if few sets hold it, else the first two or more: words are added
    until fewer than ``frequent`` sets are expected to hold them all, so the sets of a
    key stay few however many texts there are.  Long sets have more keys, which more
    sets may hold.  Keys also name the size class of the smaller set."""

    def __init__(self, words: dict[int, int], sizes: dict[int, int], threshold: float, frequent: int):
        self.threshold, self.frequent = threshold, frequent
        self.words = np.array(sorted(words), np.int64)
        self.held_by = np.array([words[w] for w in self.words.tolist()], np.int64)
        # Sets with keys of a class, and the chance that one holds a word, for each set
        # that holds it.
        self.sets, held = Counter(), Counter()
        for n, sets in sizes.items():
            for c in self.classes(n):
                self.sets[c] += sets
                held[c] += sets * n
        total = sum(n * sets for n, sets in sizes.items())
        self.chance = {_size_class(n): held[_size_class(n)] / self.sets[_size_class(n)] / total for n in sizes}
        # Different sets this similar share at least so many words.
        self.most_words = math.ceil(threshold / (1.0 - threshold) - _EPS) if threshold < 1.0 else 1

    def classes(self, n: int) -> range:
        """Size classes of the sets, none larger, that may resemble one of ``n`` words."""
        return range(_size_class(math.ceil(n * self.threshold - _EPS)), _size_class(n) + 1)

    def of_set(self, words: list[int], held_by: list[int]) -> set[int]:
        n, keys = len(words), set()
        least = math.ceil(n * self.threshold - _EPS)
        for c in filter(self.chance.__contains__, self.classes(n)):
            spare = n - _least_shared(n + max(least, 1 << c), self.threshold)
            chance, few = self.chance[c], self.frequent * max(1, (1 << c) // 16)
            begun = [(0, float(self.sets[c]), c, 1)]
            while begun:
                start, sets, key, length = begun.pop()
                for i in range(start, min(n, spare + length)):
                    longer = hash((key, words[i]))
                    expected = sets * min(1.0, held_by[i] * chance)
                    if expected < few or length == self.most_words:
                        keys.add(longer)
                    else:
                        begun.append((i + 1, expected, longer, length + 1))
        return keys

    def __call__(self, hashes: pa.Array) -> pa.Array:
        """``keys`` of every set of word hashes, a ``sketch``: one bit for each word, and for
        long sets a ``map`` with more bits, since theirs fill a sketch."""
        sizes = pc.list_value_length(hashes).to_numpy()
        words = hashes.flatten().to_numpy()
        held_by = np.zeros(len(words), np.int64)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            held_by = np.where(self.words[at] == words, self.held_by[at], 0)
        order = np.lexsort((words, held_by, np.repeat(np.arange(len(sizes)), sizes)))
        words, held_by = words[order], held_by[order]
        ends = np.cumsum(sizes)
        keys = [list(self.of_set(words[e - n:e].tolist(), held_by[e - n:e].tolist())) for n, e in zip(sizes.tolist(), ends.tolist())]
        bits = np.left_shift(np.uint64(1), words.view(np.uint64) % np.uint64(64))
        sketches = np.bitwise_or.reduceat(bits, ends - sizes).view(np.int64) if len(sizes) else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays([pa.array(keys, pa.list_(pa.int64())), pa.array(sketches), _bit_maps(words, sizes)], ["keys", "sketch", "map"])


def _bit_maps(words: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """For every set of at least ``MAPPED_SIZE`` word hashes a map with a bit for each word,
    as 64-bit numbers; null for others."""
    long = sizes >= MAPPED_SIZE
    bits = words[np.repeat(long, sizes)].view(np.uint64) // np.uint64(64) % np.uint64(MAP_BITS)
    maps = np.zeros((np.count_nonzero(long), MAP_BITS), np.uint8)
    maps[np.repeat(np.arange(len(maps)), sizes[long]), bits.astype(np.int64)] = 1
    numbers = np.packbits(maps, axis=1).view(np.int64).ravel()
    ends = np.r_[0, np.cumsum(long)] * (MAP_BITS // 64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers), mask=pa.array(~long))


def order_words(sets: DataFrame, threshold: float = DEFAULT_THRESHOLD, frequent: int = FREQUENT_WORD_SETS) -> DataFrame:
    """``sets`` (one row per distinct non-empty ``ws``, with a unique ``sid``) plus
    ``keys``, ``sketch`` and ``map`` (``SharedWordKeys``), materialised: every search
    below reads them more than once.

    Of the words held by at least ``frequent`` sets, the ``MOST_FREQUENT`` most frequent
    are told apart; all others count as rare."""
    if not 0.0 < threshold <= 1.0:
        raise ValueError("threshold must be in (0, 1]")
    hashes = F.transform("ws", lambda w: F.xxhash64(w))
    held_by = sets.select(F.explode(hashes).alias("w")).groupBy("w").agg(F.count(F.lit(1)).alias("n"))
    words = held_by.filter(F.col("n") >= frequent).orderBy(F.desc("n"), "w").limit(MOST_FREQUENT).toPandas()
    sizes = sets.groupBy(F.size("ws")).agg(F.count(F.lit(1))).collect()
    keys = SharedWordKeys(dict(zip(words["w"].tolist(), words["n"].tolist())), dict(map(tuple, sizes)), threshold, frequent)

    @F.arrow_udf("keys array<bigint>, sketch bigint, map array<bigint>")
    def keyed(hashes: pa.Array) -> pa.Array:
        return keys(hashes)

    return _saved(sets.withColumn("_k", keyed(hashes)).select(*sets.columns, "_k.keys", "_k.sketch", "_k.map"))


def _candidates(a: DataFrame, b: DataFrame, threshold: float, within: bool) -> DataFrame:
    """``sid_a, sid_b, n_a, n_b`` of all pairs that ``_similar`` may find, and few others.

    Candidates join on a shared key under two filters evaluated in the join: sizes
    (``|a| >= t|b|``) and sketches, whose differing bits each stand for a word that only
    one set holds.  Only ids, sizes and sketches travel through that join.  Long sets
    then compare their maps in the same way."""
    t = float(threshold)
    sides = {"a": a, "b": b}
    keys = {
        side: sets.select(F.col("sid").alias(f"sid_{side}"), F.size("ws").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"),
                          F.explode("keys").alias(f"key_{side}"))
        for side, sets in sides.items()
    }
    if not within:  # a few sets are sent to the others
        keys["a"] = broadcast_bounded(keys["a"])
    n_a, n_b = F.col("n_a"), F.col("n_b")
    size_ok = F.least(n_a, n_b) >= F.ceil(F.greatest(n_a, n_b) * F.lit(t) - F.lit(_EPS))
    once = (n_a < n_b) | ((n_a == n_b) & (F.col("sid_a") < F.col("sid_b"))) if within else F.col("sid_a") != F.col("sid_b")
    most_differ = n_a + n_b - 2 * _least_shared(n_a + n_b, t)
    alike = F.bit_count(F.col("sketch_a").bitwiseXOR(F.col("sketch_b"))) <= most_differ
    cand = keys["a"].join(keys["b"], (F.col("key_a") == F.col("key_b")) & once & size_ok & alike)
    cand = cut_lineage(cand.select("sid_a", "sid_b", "n_a", "n_b").distinct())
    for side, sets in sides.items():
        cand = cand.join(sets.select(F.col("sid").alias(f"sid_{side}"), F.col("map").alias(f"map_{side}")), f"sid_{side}")
    differ = F.aggregate(F.zip_with("map_a", "map_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, d: n + d)
    return cand.filter(F.coalesce(differ <= most_differ, F.lit(True))).select("sid_a", "sid_b", "n_a", "n_b")


def _similar(a: DataFrame, b: DataFrame, threshold: float, within: bool) -> DataFrame:
    """``sid_a, sid_b, ws_a, ws_b, jaccard`` of the pairs between two tables of one
    call of ``order_words``; ``within`` one table, every pair once.  Only candidates
    fetch their words for the exact check."""
    cand = _candidates(a, b, threshold, within)
    for side, sets in {"a": a, "b": b}.items():
        cand = cand.join(sets.select(F.col("sid").alias(f"sid_{side}"), words_text("ws").alias(f"text_{side}")), f"sid_{side}")
    shared = F.size(F.array_intersect(text_words("text_a"), text_words("text_b"))).cast("double")
    # Exploded, so that words are compared once: a filter would compute its column again.
    jaccard = F.transform(F.array(shared), lambda i: i / (F.col("n_a") + F.col("n_b") - i))
    found = cand.select("sid_a", "sid_b", "text_a", "text_b", F.explode(F.filter(jaccard, lambda j: j >= F.lit(float(threshold)))).alias("jaccard"))
    return found.select("sid_a", "sid_b", text_words("text_a").alias("ws_a"), text_words("text_b").alias("ws_b"), "jaccard")


def distinct_sets(sets: DataFrame) -> DataFrame:
    """Distinct non-empty ``ws`` with a ``sid`` each, materialised, so that ids
    stay fixed and texts are turned into word sets once."""
    distinct = sets.filter(F.size("ws") > 0).select(words_text("ws").alias("ws")).distinct()
    return cut_lineage(distinct.withColumn("sid", F.monotonically_increasing_id())).withColumn("ws", text_words("ws"))


def similar_set_pairs(sets: DataFrame, threshold: float = DEFAULT_THRESHOLD, frequent: int = FREQUENT_WORD_SETS) -> DataFrame:
    """All pairs of distinct non-empty word sets with Jaccard >= ``threshold``.

    ``sets`` has an array column ``ws`` (sorted distinct words; repeats are
    collapsed here).  Returns ``ws_a, ws_b, jaccard`` with ``ws_a < ws_b``."""
    ordered = order_words(distinct_sets(sets), threshold, frequent)
    found = _similar(ordered, ordered, threshold, within=True)
    return found.select(F.least("ws_a", "ws_b").alias("ws_a"), F.greatest("ws_a", "ws_b").alias("ws_b"), "jaccard")


def similar_kept_sets(sets: DataFrame, kept: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                      frequent: int = FREQUENT_WORD_SETS) -> DataFrame:
    """``ws, kept_ws, jaccard``: each non-empty word set of ``sets`` with every
    different one of ``kept`` that it reaches ``threshold`` with.  Pairs within
    either table are never formed, so many variants of one kept text cost one
    pair each."""
    new = sets.filter(F.size("ws") > 0).select("ws", F.lit(False).alias("old"))
    both = new.unionByName(kept.filter(F.size("ws") > 0).select("ws", F.lit(True).alias("old")))
    marked = both.groupBy(words_text("ws").alias("ws")).agg(F.bool_or("old").alias("old"), F.bool_or(~F.col("old")).alias("new"))
    marked = cut_lineage(marked.withColumn("sid", F.monotonically_increasing_id())).withColumn("ws", text_words("ws"))
    ordered = order_words(marked, threshold, frequent)
    found = _similar(ordered.filter("new"), ordered.filter("old"), threshold, within=False)
    return found.select(F.col("ws_a").alias("ws"), F.col("ws_b").alias("kept_ws"), "jaccard")


def least_hash(ws: str, seed: int) -> Column:
    return F.array_min(F.transform(ws, lambda w: F.xxhash64(F.lit(seed), w)))


def thin_crowds(ordered: DataFrame, threshold: float, crowd: int = CROWD) -> DataFrame | None:
    """``sid`` of texts that the first text of a crowd rejects; None if there are
    no crowds.  ``sid`` follows the processing order.

    A template with many variants would make pairs of all of them.  Variants
    mostly share their least hashed word, so they stand out as a crowd.  Its first
    text is compared with all others; if nothing like it comes earlier it is
    retained for certain, and all that resemble it are out before any pairs
    among them are looked for.  Otherwise the first text like it takes its turn
    next.  This goes on while it settles a good part of the crowds."""
    left, lost, idle = ordered, None, 0
    chased = ordered.select("sid").limit(0)
    for turn in count():
        # Texts of much the same length, so that the first one is like the others.
        crowds = left.groupBy(least_hash("ws", turn).alias("least"), F.floor(4 * F.log2(F.size("ws"))).alias("length")).agg(
            F.min("sid").alias("sid"), F.count(F.lit(1)).alias("n"))
        crowds = cut_lineage(crowds.filter(F.col("n") >= crowd))
        if crowds.isEmpty():
            return lost
        heads = cut_lineage(left.join(_few(crowds.select("sid").unionByName(chased).distinct()), "sid", "left_semi"))
        links = cut_lineage(_similar(heads, left, threshold, within=False).select("sid_a", "sid_b"))
        members = crowds.agg(F.sum("n")).first()[0]
        if links.count() < members / 10:  # texts that only share common words
            return lost
        unsure = links.filter("sid_b < sid_a").groupBy("sid_a").agg(F.min("sid_b").alias("sid"))
        out = cut_lineage(links.filter("sid_b > sid_a").join(unsure, "sid_a", "left_anti").select(F.col("sid_b").alias("sid")).distinct())
        lost = out if lost is None else lost.unionByName(out)
        idle = 0 if out.count() >= members / 10 else idle + 1
        if idle == IDLE_TURNS:
            return lost
        chased = unsure.select("sid")
        sure = heads.select("sid").join(unsure.select(F.col("sid_a").alias("sid")), "sid", "left_anti")
        left = left.join(_few(cut_lineage(out.unionByName(sure))), "sid", "left_anti")


def settle_in_order(edges: DataFrame, block: int = BLOCK_EDGES) -> DataFrame:
    """``sid`` of every text that an earlier retained text rejects, given all
    ``edges`` (``src < dst``) of the similarity graph.

    Edges are dealt out by ``dst`` in blocks of the order.  One task walks a block
    from its first text to its last: a text is out once an earlier neighbour is
    retained, and retained once all of them are out.  Whatever depends on a text
    of another block that is still open waits for the next round, so a chain
    costs one round for each block that it crosses, not one for each link."""
    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settled: dict[int, bool] = {}
        edges = (edge for batch in batches for edge in zip(*(c.to_pylist() for c in batch.columns)))
        for dst, same in groupby(edges, itemgetter(1)):
            earlier = {settled.get(src, None if open_ else True) for src, _, open_ in same}
            if True in earlier:
                settled[dst] = False
            elif None not in earlier:
                settled[dst] = True
        yield pa.RecordBatch.from_arrays([pa.array(settled, pa.int64()), pa.array(settled.values(), pa.bool_())], ["sid", "retained"])

    live = edges.select("src", "dst")
    rejected = live.select(F.col("dst").alias("sid")).limit(0)
    while n := live.count():
        waiting = live.select(F.col("dst").alias("src")).distinct().withColumn("open", F.lit(True))
        blocks = live.join(waiting, "src", "left").select("src", "dst", F.coalesce("open", F.lit(False)))
        blocks = blocks.repartitionByRange(-(-n // block), "dst").sortWithinPartitions("dst")
        settled = cut_lineage(blocks.mapInArrow(walk, "sid long, retained boolean"))
        out = settled.filter("not retained").select("sid")
        rejected = rejected.unionByName(out)
        live = live.join(settled.select(F.col("sid").alias("dst")), "dst", "left_anti")
        live = cut_lineage(live.join(out.select(F.col("sid").alias("src")), "src", "left_anti"))
    return cut_lineage(rejected)


def greedy_gate(items: DataFrame, order_cols: Sequence[str], ws_col: str = "ws",
                threshold: float = DEFAULT_THRESHOLD, frequent: int = FREQUENT_WORD_SETS) -> DataFrame:
    """``items`` plus ``passed`` and ``min_hash_similarity``.

    ``order_cols`` are unique and give the processing order.  An item fails
    when its word set has Jaccard >= ``threshold`` with an earlier retained
    item (equal sets, empty ones included, have Jaccard 1).  Rejected items
    never reject later ones.  ``min_hash_similarity`` is the highest Jaccard
    to an earlier retained item, 0.0 for retained items."""
    keyed = items.withColumns({"_ord": F.struct(*[F.col(c) for c in order_cols]), ws_col: words_text(ws_col)})
    keyed = keyed.withColumn("_text", text_id(ws_col))
    # One node per distinct word set; its id follows the order of first items.
    nodes = keyed.groupBy(F.col(ws_col).alias("ws")).agg(F.min("_ord").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    nodes = nodes.repartitionByRange("_first").sortWithinPartitions("_first").withColumn("sid", F.monotonically_increasing_id())
    nodes = cut_lineage(nodes)
    ordered = order_words(nodes.filter(F.col("ws") != "").select(text_words("ws").alias("ws"), "sid"), threshold, frequent)
    crowded = thin_crowds(ordered, threshold)
    rest = ordered if crowded is None else ordered.join(_few(crowded), "sid", "left_anti")
    edges = _similar(rest, rest, threshold, within=True)
    edges = cut_lineage(edges.select(F.least("sid_a", "sid_b").alias("src"), F.greatest("sid_a", "sid_b").alias("dst"), "jaccard"))
    rejected = settle_in_order(edges)

    # The retained neighbours of every rejected node.
    both = edges.select(F.col("dst").alias("sid"), F.col("src").alias("nbr"), "jaccard").unionByName(
        edges.select(F.col("src").alias("sid"), F.col("dst").alias("nbr"), "jaccard"))
    links = both.join(rejected, "sid", "left_semi").join(rejected.select(F.col("sid").alias("nbr")), "nbr", "left_anti")
    if crowded is not None:
        kept = rest.join(_few(rejected), "sid", "left_anti")
        found = _similar(ordered.join(_few(crowded), "sid", "left_semi"), kept, threshold, within=False)
        links = links.unionByName(found.select(F.col("sid_a").alias("sid"), F.col("sid_b").alias("nbr"), "jaccard"))
        rejected = rejected.unionByName(crowded)
    # Of neighbours equally similar only the first matters, so a node keeps one
    # per similarity.
    nbrs = links.groupBy("sid", "jaccard").agg(F.min("nbr").alias("nbr")).join(
        nodes.select(F.col("sid").alias("nbr"), F.col("_first").alias("first")), "nbr")
    nbrs = nbrs.groupBy("sid").agg(F.collect_list(F.struct("first", "jaccard")).alias("_nbrs"))
    state = nodes.select("sid", text_id("ws").alias("_text"), "_first", "_rows")
    state = state.join(rejected.withColumn("_out", F.lit(True)), "sid", "left").join(nbrs, "sid", "left")
    state = cut_lineage(state.drop("sid"))

    judged = salted_join(keyed, state, ["_text"], "_rows", [F.col("_ord")])
    retained = F.col("_out").isNull()
    passed = retained & (F.col("_ord") == F.col("_first"))
    earlier = F.filter("_nbrs", lambda s: s["first"] < F.col("_ord"))
    best = F.coalesce(F.array_max(F.transform(earlier, lambda s: s["jaccard"])), F.lit(0.0))
    sim = F.when(passed, F.lit(0.0)).when(retained, F.lit(1.0)).otherwise(best)
    out = judged.withColumns({"passed": passed, "min_hash_similarity": sim, ws_col: text_words(ws_col)})
    return out.drop("_ord", "_text", "_first", "_rows", "_out", "_nbrs")


def gate_behind(items: DataFrame, kept: DataFrame, order_cols: Sequence[str], threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``greedy_gate`` for items that come after the retained word sets ``kept``
    (``ws``) of earlier runs.

    Items like a kept set fail with their similarity to it; only the others are
    compared with each other.  Kept sets are never compared among themselves."""
    items = cut_lineage(items)
    near = similar_kept_sets(items, kept, threshold).select("ws", "jaccard").unionByName(kept.select("ws", F.lit(1.0).alias("jaccard")))
    near = near.groupBy("ws").agg(F.max("jaccard").alias("min_hash_similarity"))
    near = cut_lineage(near.join(items.groupBy("ws").agg(F.count(F.lit(1)).alias("_rows")), "ws"))
    met = cut_lineage(salted_join(items, near, ["ws"], "_rows", [F.col(c) for c in order_cols], how="left").drop("_rows"))
    fresh = greedy_gate(met.filter(F.col("min_hash_similarity").isNull()).drop("min_hash_similarity"), order_cols, "ws", threshold)
    return fresh.unionByName(met.filter(F.col("min_hash_similarity").isNotNull()).withColumn("passed", F.lit(False)))


def side_sets(pairs: DataFrame, key: Sequence[str] = ("dataset_id", "index")) -> DataFrame:
    """``key, side, ws``: the word sets of both texts of every pair."""
    return pairs.select(
        *key,
        F.explode(F.array(
            F.struct(F.lit(1).alias("side"), word_set("text1").alias("ws")),
            F.struct(F.lit(2).alias("side"), word_set("text2").alias("ws")),
        )).alias("s"),
    ).select(*key, "s.side", "s.ws")


def pair_verdicts(judged: DataFrame, key: Sequence[str] = ("dataset_id", "index")) -> DataFrame:
    """``key``, ``passed`` (both sides retained) and ``min_hash_similarity1`` and
    ``min_hash_similarity2`` from judged sides."""
    return judged.groupBy(*key).agg(
        F.bool_and("passed").alias("passed"),
        F.max(F.when(F.col("side") == 1, F.col("min_hash_similarity"))).alias("min_hash_similarity1"),
        F.max(F.when(F.col("side") == 2, F.col("min_hash_similarity"))).alias("min_hash_similarity2"),
    )


def pair_gate(pairs: DataFrame, threshold: float = DEFAULT_THRESHOLD, key: Sequence[str] = ("dataset_id", "index"),
              **kw) -> DataFrame:
    """Near-duplicate gate on pairs with one shared index for both sides.

    Sides are taken in order (key, side), the source before the target, and
    each retained side enters the index even when the other side fails.
    Returns ``key`` plus ``passed`` (both sides retained) and
    ``min_hash_similarity1``/``min_hash_similarity2``."""
    return pair_verdicts(greedy_gate(side_sets(pairs, key), [*key, "side"], "ws", threshold, **kw), key)
