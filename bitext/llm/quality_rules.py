"""Document quality by weak supervision.

Each rule looks at one measurement of a text and votes *good*, *bad* or
abstains.  No rule is trusted outright: expectation-maximisation estimates,
from the votes on all documents alone, how often each rule says *good* on good
and on bad documents.  A document's quality is then the posterior
probability that it is good, so a single failed rule no longer rejects a
text that everything else speaks for.

Only the counts of distinct vote patterns (at most 3 to the number of rules)
reach the driver; measuring, voting and scoring are column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bitext.llm.tables import SPACE, WORD, full_text, let, saved

WINDOW = 5

#: Runs of marks as in "word!!" or "word***", and marks that stand alone.
ODD_MARKS = r"[^\p{L}\p{N}\s]{2,}|(?<=\s)[^\p{L}\p{N}\s](?=\s)"


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``value(measures)`` is above ``bad``, good where it is
    at most ``good``, and abstains in between or where the value is null."""

    value: Callable[[Column], Column]
    good: float
    bad: float


def _share(part: str, whole: str) -> Callable[[Column], Column]:
    return lambda m: m[part] / F.nullif(m[whole], F.lit(0))


#: Each kind of unwanted text should trouble several rules, for agreement is
#: what their accuracies are estimated from.
RULES = {
    "odd_marks": Rule(_share("n_odd_marks", "n_words"), 0.03, 0.10),
    "symbols": Rule(_share("n_symbols", "n_words"), 0.03, 0.10),
    "not_letters": Rule(lambda m: 1 - _share("n_letters", "word_chars")(m), 0.08, 0.12),
    "capitals": Rule(_share("n_capitals", "n_letters"), 0.15, 0.40),
    "repeated_words": Rule(_share("n_repeat_words", "n_words"), 0.05, 0.15),
    "repeated_lines": Rule(_share("n_dup_lines", "n_lines"), 0.10, 0.30),
}


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents, and per rule the chance of a *good* vote,
    given that it votes, on good and on bad documents."""

    prior: float
    good: tuple[float, ...]
    bad: tuple[float, ...]


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in a window of five words found twice or more.
    ``hashes`` holds one hash per word."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda s: F.filter(
            s, lambda x, k: x["h"].eqNullSafe(F.get(s, k - 1)["h"]) | x["h"].eqNullSafe(F.get(s, k + 1)["h"])))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        first = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        total = F.aggregate(starts, first, lambda a, i: F.struct(
            (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")))
        return total["n"]

    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    repeated = let(hashes, lambda h: F.when(F.size(h) > WINDOW, let(windows(h), lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0)))).otherwise(F.lit(0)))
    return repeated


def measures(text: Column) -> Column:
    """Struct of counts over the whole text; a null text counts as empty."""
    text = full_text(text)

    def left(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")).cast("long")

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    hashes = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    words = let(hashes, lambda h: F.struct(F.size(h).cast("long").alias("n"), _repeated_words(h).cast("long").alias("r")))
    line_counts = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), F.size(F.array_distinct(x)).cast("long").alias("d")))
    counts = F.struct(
        words.alias("w"), line_counts.alias("l"), left(SPACE).alias("word_chars"),
        left(r"[^#*$%&|<>]+").alias("n_symbols"), left(r"[^\p{L}]+").alias("n_letters"),
        left(r"[^\p{Lu}]+").alias("n_capitals"),
        F.regexp_count(text, F.lit(ODD_MARKS)).cast("long").alias("n_odd_marks"))
    return let(counts, lambda c: F.struct(
        c["w"]["n"].alias("n_words"), c["word_chars"].alias("word_chars"), c["n_symbols"].alias("n_symbols"),
        (c["l"]["n"] - c["l"]["d"]).alias("n_dup_lines"), c["w"]["r"].alias("n_repeat_words"),
        c["l"]["n"].alias("n_lines"), c["n_letters"].alias("n_letters"), c["n_capitals"].alias("n_capitals"),
        c["n_odd_marks"].alias("n_odd_marks")))


def base_failed(m: Column) -> Column:
    """Too short to judge, or a fifth of the words stand in repeated windows."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def votes(m: Column, rules: dict[str, Rule]) -> list[Column]:
    """Per rule 1 (good), -1 (bad) or 0 (abstains)."""
    return [F.when(r.value(m) > r.bad, -1).when(r.value(m) <= r.good, 1).otherwise(0) for r in rules.values()]


def fit_votes(measured: DataFrame, rules: dict[str, Rule] = RULES, rounds: int = 200) -> VoteModel:
    """Estimate the model from column ``m`` (``measures``) of all documents.

    Starts from the majority vote.  Without a single vote, every document is
    good with probability one half."""
    pattern = [v.alias(name) for name, v in zip(rules, votes(F.col("m"), rules))]
    counts = measured.select(*pattern).groupBy(*rules).count().collect()
    table = [(row["count"], [row[name] for name in rules]) for row in counts]
    total = sum(n for n, _ in table)
    posterior = [0.5 + 0.5 * sum(v) / max(1, sum(map(abs, v))) for _, v in table]
    model = VoteModel(0.5, (0.5,) * len(rules), (0.5,) * len(rules))
    for _ in range(rounds if total else 0):
        def says_good(r: int, weight: list[float]) -> float:
            voted = sum(n * q for (n, v), q in zip(table, weight) if v[r])
            return (1 + sum(n * q for (n, v), q in zip(table, weight) if v[r] > 0)) / (2 + voted)

        against = [1 - q for q in posterior]
        model = VoteModel(
            min(0.99, max(0.01, sum(n * q for (n, _), q in zip(table, posterior)) / total)),
            tuple(says_good(r, posterior) for r in range(len(rules))),
            tuple(says_good(r, against) for r in range(len(rules))))
        updated = [1 / (1 + math.exp(-log_odds(model, v))) for _, v in table]
        done = max(abs(a - b) for a, b in zip(updated, posterior)) < 1e-9
        posterior = updated
        if done:
            break
    return model


def vote_weights(model: VoteModel) -> list[tuple[float, float]]:
    """Per rule the log-odds that its good and its bad vote add."""
    return [(math.log(g / b), math.log((1 - g) / (1 - b))) for g, b in zip(model.good, model.bad)]


def log_odds(model: VoteModel, vote: list[int]) -> float:
    prior = math.log(model.prior / (1 - model.prior))
    return prior + sum(up if v > 0 else down for v, (up, down) in zip(vote, vote_weights(model)) if v)


def quality(m: Column, model: VoteModel, rules: dict[str, Rule] = RULES) -> Column:
    """Posterior probability that a document with measures ``m`` is good."""
    odds = F.lit(math.log(model.prior / (1 - model.prior)))
    for vote, (up, down) in zip(votes(m, rules), vote_weights(model)):
        odds = odds + F.when(vote > 0, up).when(vote < 0, down).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def judge_documents(docs: DataFrame, text: str = "text", rules: dict[str, Rule] = RULES, threshold: float = 0.5) -> DataFrame:
    """One row per document: ``row`` (the document without its text), ``m``
    (its measures), ``quality``, ``base_failed`` and ``kept``.

    Null and empty texts have no words, so they fail the base rule.  Repeated
    rows are judged each on its own and alike."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    measured = saved(docs.select(F.struct(*others).alias("row"), measures(F.col(text)).alias("m")), "quality-measures")
    model = fit_votes(measured, rules)
    m = F.col("m")
    judged = measured.select("row", "m", quality(m, model, rules).alias("quality"), base_failed(m).alias("base_failed"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def keep_good_documents(docs: DataFrame, text: str = "text", rules: dict[str, Rule] = RULES, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, columns unchanged, that ``judge_documents`` keeps.
    Texts are measured again where they lie instead of being joined back."""
    model = fit_votes(docs.select(measures(F.col(text)).alias("m")), rules)
    good = let(measures(F.col(text)), lambda m: ~base_failed(m) & (quality(m, model, rules) >= threshold))
    return docs.where(good)
