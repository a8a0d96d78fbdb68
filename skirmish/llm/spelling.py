"""Grouping words that differ by one letter under their most frequent spelling.

Two words are near if one inserted, deleted or replaced character turns one
into the other. They are found with asymmetric chunks: a word gives its two
halves, and every word gives all its substrings of that length with their
places. One edit leaves one half intact: the first at its place, or the second
shifted by the difference in length, which is at most one. So near words meet
in an equality join on substring, place and length, and the edit distance of
each pair that met is then checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skirmish.llm.text import lower_ascii
from skirmish.session import materialize

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 6
MIN_COUNT = 5
FORM_RATIO = 5


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for each run of letters in the texts, with A to Z in lower case."""
    text = lower_ascii(F.coalesce(docs["text"], F.lit("")))
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTER_RUN), F.lit(0))).alias("word"))


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs ``word``, ``other`` of the distinct ``words`` that are one edit apart."""
    size = F.char_length("word")
    words = words.select("word", size.alias("size"))
    half = F.floor(F.col("size") / 2).cast("int")

    def key(chunk, place, length):
        return F.struct(chunk.alias("chunk"), place.cast("int").alias("place"), length.cast("int").alias("size"))

    first, second = F.substring("word", F.lit(1), half), F.substring("word", half + 1, half)
    halves = words.select("word", F.inline(F.array(*[
        key(chunk, place, F.col("size") + shift) for shift in (-1, 0, 1)
        for chunk, place in ((first, F.lit(0)), (second, half + shift))])))
    # The other word's half is as long as this one's, one shorter or one longer.
    widths = F.array_distinct(F.array(*[F.floor((F.col("size") + shift) / 2).cast("int") for shift in (-1, 0, 1)]))
    grams = (words.select("word", "size", F.explode(widths).alias("width"))
             .select(F.col("word").alias("other"), "size", "width",
                     F.explode(F.sequence(F.lit(0), F.col("size") - F.col("width"))).alias("place"))
             .select("other", "size", "place", F.substring("other", F.col("place") + 1, F.col("width")).alias("chunk")))
    return (halves.join(grams, ["chunk", "place", "size"])
            .where(F.levenshtein("word", "other", 1) == 1).select("word", "other").distinct())


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms; every pass doubles the distance covered."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                            "word_roots")
        if not roots.where("moved").take(1):
            return roots.drop("moved")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Frequent words, how often they occur, and the spelling each is a variant of.

    ``words`` has one row for each occurrence of a ``word``; null words, words
    of fewer than six characters and words seen fewer than five times are left
    out. ``form`` is the most frequent near word (of equally frequent ones, the
    first in code-point order) if it occurs at least five times as often as the
    word, and ``root`` is where the forms end. Ids and other columns are not
    looked at; an empty table gives an empty result.
    """
    counts = materialize(words.where(F.char_length("word") >= MIN_LETTERS).groupBy("word")
                         .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT), "words")
    other = counts.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = F.min(F.struct((-F.col("other_n")).alias("minus"), "other"))
    nearest = (near_words(counts).join(other, "other").groupBy("word")
               .agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")))
    is_form = -F.col("best.minus") >= FORM_RATIO * F.col("n")
    found = materialize(counts.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.other")).alias("form"),
        F.when(is_form, -F.col("best.minus")).alias("form_n")), "words")
    roots = _roots(found.where("form is not null"))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
