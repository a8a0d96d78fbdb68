"""Finding benchmark passages in training documents with a positional index.

The index lists, for chosen terms, every document and word position where the
term stands. A phrase is looked up from its rarest terms: their position
lists, moved back by each term's place in the phrase, are intersected first,
and only documents that survive have the lists of the other terms read. With
``slop`` 0 the result is exact phrase matches; above 0 each term may stand up
to that many words from its place relative to the rarest term.

Terms are held as 64-bit hashes. The end of every document is indexed as an
empty term, so the index also knows each document's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skirmish.llm.text import NOT_ALPHANUMERIC, document_key, lower_ascii, split_words
from skirmish.session import materialize

INDEXED_TERMS = 2
OFFSETS = "bit_or(shiftleft(1L, offset))"


def _words(df: DataFrame):
    return split_words(lower_ascii(df["text"]), NOT_ALPHANUMERIC)


def benchmark_phrases(benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Every run of ``length`` words of each item: ``phrase``, ``item_ids``.

    An item with fewer words, but not none, is one phrase. Equal phrases of
    several items are one row.
    """
    last = F.greatest(F.size("words") - F.lit(length), F.lit(0))
    return (benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words(benchmark).alias("words"))
            .where(F.size("words") > 0)
            .select("item_id", "words", F.explode(F.sequence(F.lit(1), last + 1)).alias("first"))
            .select("item_id", F.slice("words", F.col("first"), F.lit(length)).alias("phrase"))
            .groupBy("phrase").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The positional index of the given terms: ``doc_id``, ``key``, ``position``, ``term``."""
    words = F.array_append(_words(docs), F.lit(""))
    return (docs.select("doc_id", document_key(docs["doc_id"], docs["text"]).alias("key"), words.alias("words"))
            .select("doc_id", "key", F.posexplode("words").alias("position", "word"))
            .select("doc_id", "key", "position", F.xxhash64("word").alias("term"))
            .join(terms.select("term"), "term", "left_semi"))


def _intersect(found: DataFrame, terms: DataFrame, index: DataFrame, slop: int) -> DataFrame:
    """Keep the places in ``found`` where each of ``terms`` stands at its offset, give or take ``slop``."""
    wanted = found.join(terms, "phrase_id").withColumn("position", F.col("start") + F.col("offset"))
    if slop:
        wanted = wanted.withColumn("position", F.explode(F.sequence(
            F.col("position") - slop, F.col("position") + slop)))
    return (wanted.join(index, ["key", "position", "term"])
            .groupBy("key", "phrase_id", "start").agg(F.expr(OFFSETS).alias("seen"), F.first("mask").alias("mask"))
            .where("seen = mask").select("key", "phrase_id", "start"))


def phrase_matches(docs: DataFrame, phrases: DataFrame, slop: int = 0) -> tuple[DataFrame, DataFrame]:
    """Where the phrases stand, and the length of every document.

    The first table has ``key``, ``start``, ``n_terms``, ``item_ids``; the
    second ``doc_id``, ``key``, ``n_words``.

    ``phrases`` holds word arrays of up to 63 words. ``start`` is the word
    position where the phrase begins (with ``slop``, where it would begin
    judged by its rarest term).
    """
    spark = docs.sparkSession
    phrases = materialize(phrases.withColumn("phrase_id", F.monotonically_increasing_id()), "phrases")
    terms = (phrases.select("phrase_id", F.posexplode("phrase").alias("offset", "word"))
             .select("phrase_id", "offset", F.xxhash64("word").alias("term")))
    counted = materialize(terms.select("term").distinct(), "terms")
    counts = postings(docs, counted).groupBy("term").count()
    by_rarity = Window.partitionBy("phrase_id").orderBy("count", "offset")
    everywhere = Window.partitionBy("phrase_id")
    # A phrase with a term that no document has cannot match.
    terms = materialize(
        terms.join(counts, "term", "left")
        .withColumn("missing", F.max(F.col("count").isNull()).over(everywhere))
        .where("not missing")
        .withColumn("rank", F.row_number().over(by_rarity)).drop("missing", "count"), "terms")

    def ranked(low: int, high: int) -> DataFrame:
        chosen = terms.where(F.col("rank").between(low, high))
        masks = chosen.groupBy("phrase_id").agg(F.expr(OFFSETS).alias("mask"))
        return chosen.drop("rank").join(masks, "phrase_id")

    end = spark.range(1).select(F.xxhash64(F.lit("")).alias("term"))
    rare = terms.where(F.col("rank") <= INDEXED_TERMS).select("term").distinct()
    index = materialize(postings(docs, materialize(rare.union(end), "terms")), "postings")
    lengths = (index.where(F.col("term") == F.xxhash64(F.lit("")))
               .select("doc_id", "key", F.col("position").cast("bigint").alias("n_words")))
    found = (index.join(ranked(1, 1), "term")
             .select("key", "phrase_id", (F.col("position") - F.col("offset")).alias("start")).distinct())
    second = ranked(2, INDEXED_TERMS)
    longer = terms.groupBy("phrase_id").agg(F.max("rank").alias("n_terms"))
    short = found.join(longer.where("n_terms = 1"), "phrase_id", "left_semi")
    found = materialize(_intersect(found, second, index, slop).unionByName(short), "matches")

    survivors = materialize(found.select("key").distinct(), "matches")
    texts = (docs.select("doc_id", "text").withColumn("key", document_key(docs["doc_id"], docs["text"]))
             .join(survivors, "key", "left_semi"))
    rest = ranked(INDEXED_TERMS + 1, 63)
    full = _intersect(found, rest, postings(texts, counted), slop)
    short = found.join(longer.where(F.col("n_terms") <= INDEXED_TERMS), "phrase_id", "left_semi")
    matches = (full.unionByName(short).join(longer, "phrase_id")
               .join(phrases.select("phrase_id", "item_ids"), "phrase_id")
               .select("key", "start", "n_terms", "item_ids"))
    return materialize(matches, "matches"), lengths


def clean_documents(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``docs`` without the rows that contain a phrase of the benchmark."""
    matches, _ = phrase_matches(docs, benchmark_phrases(benchmark, length))
    found = materialize(matches.select("key").distinct(), "matches")
    return docs.join(found, document_key(docs["doc_id"], docs["text"]) == found["key"], "left_anti")


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Per document, the words and items of ``benchmark`` phrases found in it.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any match),
    ``n_items``, ``items_sha256`` (of the item ids, sorted as strings and
    joined by commas) and ``contaminated``. Documents without text have no
    words; an empty benchmark leaves every document clean; items without an
    id count as hits but not as items. Repeated rows are each returned.
    """
    matches, lengths = phrase_matches(docs, benchmark_phrases(benchmark, length))
    hit = (matches.select("key", F.explode(F.sequence("start", F.col("start") + F.col("n_terms") - 1)).alias("at"))
           .distinct().groupBy("key").agg(F.count("*").alias("n_hit")))
    items = (matches.select("key", F.explode("item_ids").alias("item_id"))
             .groupBy("key").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    found = materialize(hit.join(items, "key", "left"), "matches")
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return (lengths.join(found, "key", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                    F.size(listed).cast("bigint").alias("n_items"),
                    F.sha2(F.concat_ws(",", listed), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated")))
