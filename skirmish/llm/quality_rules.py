"""Quality rules: an ordered decision list learned from labelled documents.

Sequential covering: a rule is a conjunction of thresholds on text
statistics. It is grown condition by condition on two thirds of the labelled
rows, pruned on the other third, and the rows it covers are taken away before
the next rule is learned. The list becomes one conditional Spark expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skirmish.llm.text import ASCII_SPACE, split_words
from skirmish.session import materialize

#: At most so many labelled rows are fetched to learn from, chosen by a hash of their id.
LABELLED_ROWS = 20_000
FEATURES = {
    "n_words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}


def text_statistics(docs: DataFrame, carried: str = "doc_id") -> DataFrame:
    """The column ``carried`` and the counts the rules are made of; a null text has only zeros.

    ``n_repeat_words`` counts the words inside three-word windows that stand
    in the text more than once. Everything is computed inside the row.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(
        carried, split_words(text, ASCII_SPACE).alias("words"),
        F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"))
    return rows.select(
        carried, F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"), "n_symbols", "n_dup_lines",
        _once(_windows(F.col("words")), _repeated_words).cast("bigint").alias("n_repeat_words"))


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often ``then`` names it."""
    return F.transform(F.array(value), then)[0]


def _windows(words: Column) -> Column:
    """A hash of every three consecutive words."""
    def windows(hashes: Column) -> Column:
        pairs = F.zip_with(hashes, F.slice(hashes, F.lit(2), F.size(hashes)), lambda a, b: F.xxhash64(a, b))
        triples = F.zip_with(pairs, F.slice(hashes, F.lit(3), F.size(hashes)), lambda a, b: F.xxhash64(a, b))
        return F.slice(triples, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0)))
    return _once(F.transform(words, lambda word: F.xxhash64(word)), windows)


def _repeated_words(windows: Column) -> Column:
    """How many words stand in windows that occur twice or more."""
    def count(ordered: Column) -> Column:
        neighbours = F.zip_with(F.slice(ordered, F.lit(1), F.size(ordered) - 1),
                                F.slice(ordered, F.lit(2), F.size(ordered)),
                                lambda a, b: F.when(a["window"] == b["window"], F.array(
                                    a["at"], a["at"] + 1, a["at"] + 2, b["at"], b["at"] + 1, b["at"] + 2)))
        return F.size(F.array_distinct(F.flatten(F.filter(neighbours, lambda places: places.isNotNull()))))
    # Sorting (window, place) brings equal windows side by side.
    ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _once(ordered, count)).otherwise(0)


@dataclass(frozen=True)
class Condition:
    """``feature`` is at least (or, if not ``above``, below) ``bound``."""

    feature: str
    above: bool
    bound: float

    def holds(self, row: dict[str, float]) -> bool:
        return (row[self.feature] >= self.bound) == self.above

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature]).cast("double")
        return value >= self.bound if self.above else value < self.bound


def _covered(rule: tuple[Condition, ...], rows: list[dict]) -> tuple[int, int]:
    hits = [r["bad"] for r in rows if all(c.holds(r) for c in rule)]
    return sum(hits), len(hits) - sum(hits)


def _grow(rows: list[dict], n_bounds: int) -> tuple[Condition, ...]:
    """Add the condition with the largest information gain until no good row is covered."""
    rule: tuple[Condition, ...] = ()
    while len(rule) < 4:
        bad = sum(r["bad"] for r in rows)
        if not bad or bad == len(rows):
            break
        best, gain = None, 1e-9
        for feature in FEATURES:
            ordered = sorted(rows, key=lambda r: r[feature])
            before = [0]
            for r in ordered:
                before.append(before[-1] + r["bad"])
            step = max(1, len(rows) // n_bounds)
            for i in range(step, len(rows), step):
                while i < len(rows) and ordered[i][feature] == ordered[i - 1][feature]:
                    i += 1
                if i >= len(rows):
                    break
                bound = (ordered[i][feature] + ordered[i - 1][feature]) / 2
                for above, p, n in ((False, before[i], i), (True, bad - before[i], len(rows) - i)):
                    if p:
                        value = p * (math.log2(p / n) - math.log2(bad / len(rows)))
                        if value > gain:
                            best, gain = Condition(feature, above, bound), value
        if best is None:
            break
        rule += (best,)
        rows = [r for r in rows if best.holds(r)]
    return rule


def learn_rules(rows: list[dict], min_precision: float = 0.9, max_rules: int = 8,
                n_bounds: int = 64) -> list[tuple[Condition, ...]]:
    """Rules that reject, in order; ``rows`` have every feature and ``bad`` (0 or 1).

    A rule enters the list only if at least ``min_precision`` of what it
    covers in the rows it was not grown on is bad, so good documents stay.
    """
    rules: list[tuple[Condition, ...]] = []
    while len(rules) < max_rules:
        growing = [r for i, r in enumerate(rows) if i % 3]
        pruning = [r for i, r in enumerate(rows) if not i % 3]
        rule = _grow(growing, n_bounds)
        options = []
        for length in range(1, len(rule) + 1):
            bad, good = _covered(rule[:length], pruning)
            if bad >= 3 and bad / (bad + good) >= min_precision:
                options.append((bad - good, -length))
        if not options:
            break
        rule = rule[:-max(options)[1]]
        rules.append(rule)
        rows = [r for r in rows if not all(c.holds(r) for c in rule)]
    return rules


def rejects(rules: list[tuple[Condition, ...]]) -> Column:
    """The decision list as one expression: true where a rule rejects the document."""
    decision = F.lit(False)
    for rule in reversed(rules):
        decision = F.when(reduce(lambda a, b: a & b, [c.column() for c in rule]), True).otherwise(decision)
    return decision


MIN_WORDS = 50
FAILED = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > 50 * n_words"


def fitted_rules(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> Column:
    """Learn from labelled documents; the result is true where a rule rejects a row of statistics.

    Labels without a quality are ignored; with no usable labels nothing is
    rejected.
    """
    known = materialize(labels.where("quality is not null").select("doc_id", "quality")
                        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows), "labels")
    # Written first: Spark would otherwise work out the statistics of all documents to filter them before the join.
    labelled = materialize(docs.select("doc_id", "text").join(known.select("doc_id"), "doc_id", "left_semi"), "labels")
    rows = (text_statistics(labelled).where(f"not ({FAILED})").join(known, "doc_id")
            .select(*[F.expr(e).cast("double").alias(k) for k, e in FEATURES.items()],
                    (F.col("quality") == 0).cast("int").alias("bad"), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows))
    return rejects(learn_rules([r.asDict() for r in rows.collect()]))


def quality_verdicts(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Statistics of every document, ``base_failed`` and ``kept``.

    Two fixed limits come first: fewer than 50 words, or more than half of the
    words repeated, fail a document. The learned list judges the rest.
    """
    rejected = fitted_rules(docs, labels, labelled_rows)
    return (text_statistics(docs).withColumn("base_failed", F.expr(FAILED))
            .withColumn("kept", ~F.col("base_failed") & ~rejected))


def good_documents(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, unchanged."""
    rejected = fitted_rules(docs, labels, labelled_rows)
    judged = text_statistics(docs.select("text", F.struct("*").alias("document")), "document")
    return judged.where(~F.expr(FAILED) & ~rejected).select("document.*")
