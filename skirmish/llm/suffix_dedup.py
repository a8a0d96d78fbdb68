"""Removing byte strings that occur more than once in the corpus.

A difference-cover suffix method, cut off at the length that matters.
Positions whose remainder by 133 is in a difference cover are sampled: for
any two places in the corpus, some shift below 133 brings both onto sampled
positions. So two equal 200-byte strings always contain a pair of sampled
suffixes that agree in their next 68 bytes. The sampled suffixes' prefixes
are named and sorted first. Only the remaining suffixes that lie in front of
a repeated name are then sorted by their full 200-byte prefix, and equal
neighbours are the repeated strings. As prefixes end at 200 bytes, the names
need no further recursion.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skirmish.llm.shared_keys import BLOCK_BYTES, SpanHashes, count_bytes, shared_strings, texts_of
from skirmish.llm.text import document_key
from skirmish.session import materialize

PERIOD = 133
#: Every remainder of 133 is the difference of two of these.
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)


def _sampled(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sampled positions with room for a name, their documents, and the names."""
    data, bounds = texts_of(table)
    sizes = np.diff(bounds) - (length - PERIOD + 1) + 1
    pattern = (np.arange(0, max(0, sizes.max(initial=0)) + PERIOD, PERIOD)[:, None] + np.array(COVER)).ravel()
    counts = np.searchsorted(pattern, np.maximum(sizes, 0))
    doc = np.repeat(np.arange(len(sizes)), counts)
    at = np.concatenate([pattern[:n] for n in counts] or [pattern[:0]]) + bounds[doc]
    return at, doc, SpanHashes(data)(at, at + length - PERIOD + 1)


def _joined_runs(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or touching ranges, given in order of ``first``."""
    if not len(first):
        return first, last
    reach = np.maximum.accumulate(last)
    new = np.r_[True, first[1:] > reach[:-1]]
    return first[new], reach[np.r_[np.flatnonzero(new)[1:] - 1, len(first) - 1]]


def _expanded(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers of the half-open ranges."""
    sizes = last - first
    return np.arange(sizes.sum()) + np.repeat(first - np.r_[0, np.cumsum(sizes)[:-1]], sizes) if len(sizes) else first


def shortened_texts(docs: DataFrame, length: int = 200, keep_first: bool = False) -> DataFrame:
    """The documents that lose something: ``key``, ``n_removed``, ``n_spans``, ``kept_text`` (binary).

    Every byte covered by a ``length``-byte string that starts anywhere else
    too is removed. With ``keep_first`` one place of each string, the first in
    an order of all documents, keeps it; rows equal in id and text then count
    as one document. ``key`` is the document's ``document_key``.
    """
    if length < PERIOD + 16:
        raise ValueError(f"length must be at least {PERIOD + 16}")
    total = count_bytes(docs)
    n_blocks = max(1, total // BLOCK_BYTES)
    rows = (docs.select(document_key(docs["doc_id"], docs["text"]).alias("key"),
                        docs["text"].cast("binary").alias("text"))
            .where(F.octet_length("text") >= length))
    block = F.pmod("key", F.lit(n_blocks)).cast("int")

    # Whole copies lose everything; only the first of each group is compared further.
    by_text = ["size", "one", "two"]
    hashed = rows.select("key", F.octet_length("text").alias("size"), F.xxhash64("text").alias("one"),
                         F.crc32("text").alias("two"))
    groups = hashed.groupBy(by_text).agg(F.min("key").alias("kept"), F.count("*").alias("n")).where("n > 1")
    copies = materialize(hashed.join(materialize(groups, "copies"), by_text).select(
        block.alias("block"), F.col("key").alias("doc_id"), (F.col("key") == F.col("kept")).alias("first"),
        F.col("size").cast("bigint").alias("size")).distinct(), "copies")

    def names(table: pa.Table) -> np.ndarray:
        return np.unique(_sampled(table, length)[2])

    def candidates(table: pa.Table, shared: np.ndarray, notes: pa.Table) -> pa.Table:
        """The texts with repeated names, and the ranges of their strings that need comparing."""
        copied = {i: f for i, f in zip(notes["doc_id"].to_pylist(), notes["first"].to_pylist()) if f is not None}
        ids = table["key"].to_pylist()
        kept, ranges, least, seen = [], [], [], set()
        if len(ids):
            at, doc, keys = _sampled(table, length)
            _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
            hit = shared[which] | (counts[which] > 1)
            at, doc, keys = at[hit], doc[hit], keys[hit].view(np.int64)
            bounds = texts_of(table)[1]
            first = np.maximum(at - PERIOD + 1, bounds[doc]) - bounds[doc]
            last = np.minimum(at + 1, bounds[doc + 1] - length + 1) - bounds[doc]
            cuts = np.searchsorted(doc, np.arange(len(ids) + 1))
            for i in range(len(ids)):
                if cuts[i] < cuts[i + 1] and copied.get(ids[i], True) and ids[i] not in seen:
                    seen.add(ids[i])
                    runs = _joined_runs(first[cuts[i]:cuts[i + 1]], last[cuts[i]:cuts[i + 1]])
                    kept.append(i)
                    ranges.append(np.stack(runs).astype(np.int64).tobytes())
                    least.append(keys[cuts[i]:cuts[i + 1]].min())
        table = table.take(pa.array(kept, pa.int64()))
        return pa.table({"key": table["key"].cast(pa.int64()), "text": table["text"].cast(pa.binary()),
                         "ranges": pa.array(ranges, pa.binary()), "least": pa.array(least, pa.int64()),
                         "copied": pa.array([ids[i] in copied for i in kept], pa.bool_())})

    judged = materialize(shared_strings(
        rows.withColumn("block", block), names, candidates,
        "key bigint, text binary, ranges binary, least bigint, copied boolean", n_keys=total // 11,
        notes=copies.drop("size")), "strings")

    # Texts with the same least name are mostly near copies. In one block they send each string once;
    # groups that exceed a block are spread over several.
    large = materialize(judged.groupBy("least").agg(F.sum(F.octet_length("text")).alias("bytes"))
                        .where(F.col("bytes") > BLOCK_BYTES), "strings")
    share = F.pmod("key", F.coalesce(F.ceil(F.col("bytes") / BLOCK_BYTES), F.lit(1)))
    gathered = judged.join(large, "least", "left").select(
        "key", "text", "ranges", "copied",
        F.pmod(F.xxhash64("least", share), F.lit(n_blocks)).cast("int").alias("block"))

    def compared(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = texts_of(table)
        parts = [_expanded(*np.frombuffer(r.as_buffer(), np.int64).reshape(2, -1)) + start
                 for r, start in zip(table["ranges"], bounds)]
        at = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        return at, SpanHashes(data)(at, at + length)

    def strings(table: pa.Table) -> np.ndarray:
        return np.unique(compared(table)[1])

    def remove(table: pa.Table, shared: np.ndarray, _: pa.Table) -> pa.Table:
        out = []
        if table.num_rows:
            table = table.sort_by("key")
            data, bounds = texts_of(table)
            at, keys = compared(table)
            _, places, which, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            start, hit = at, shared[which] | (counts[which] > 1)
            if keep_first:
                # A string that overlaps its own first place leaves that place whole.
                hit = shared[which] | (places[which] < np.arange(len(at)))
                start = np.where(shared[which], at, np.maximum(at, at[places[which]] + length))
            at, start = at[hit], start[hit]
            cuts = np.searchsorted(at, bounds)
            for i, copied in enumerate(table["copied"].to_pylist()):
                size = int(bounds[i + 1] - bounds[i])
                own = slice(cuts[i], cuts[i + 1])
                order = np.argsort(start[own], kind="stable")
                first, last = _joined_runs(start[own][order], at[own][order] + length)
                if copied and not keep_first or not len(first):
                    continue
                text, edges = data[bounds[i]:bounds[i + 1]].tobytes(), [0]
                for a, b in zip((first - bounds[i]).tolist(), (last - bounds[i]).tolist()):
                    edges += [a, b]
                edges.append(size)
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((table["key"][i].as_py(), size - len(kept), len(first), kept))
        columns = list(zip(*out)) or [()] * 4
        return pa.table({**{name: pa.array(c, pa.int64())
                            for name, c in zip(("key", "n_removed", "n_spans"), columns)},
                         "kept_text": pa.array(columns[3], pa.binary())})

    removed = shared_strings(gathered, strings, remove, "key bigint, n_removed bigint, n_spans bigint, "
                             "kept_text binary", n_keys=total // 5, earlier=keep_first)
    return removed.unionByName(copies.where(~F.col("first") if keep_first else F.lit(True)).select(
        F.col("doc_id").alias("key"), F.col("size").alias("n_removed"), F.lit(1).cast("bigint").alias("n_spans"),
        F.lit("").cast("binary").alias("kept_text")))


def string_digest(docs: DataFrame, length: int = 200) -> DataFrame:
    """What every document keeps: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``.

    Strings never cross documents and are judged on the input. Null texts are
    empty; texts shorter than ``length`` are kept; repeated rows are copies of
    each other, so long ones lose everything.
    """
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", document_key(docs["doc_id"], docs["text"]).alias("key"),
                        F.octet_length(text).cast("bigint").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    changed = materialize(shortened_texts(docs, length).select(
        "key", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept")), "strings")
    none = F.lit(0).cast("bigint")
    return whole.join(changed, "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"),
        F.coalesce("n_spans", none).alias("n_spans"), F.coalesce("kept", "whole").alias("kept_sha256"))


@F.pandas_udf(StringType())
def _whole_characters(texts: pd.Series) -> pd.Series:
    """Texts without the bytes of incomplete characters."""
    return texts.map(lambda text: text.decode("utf-8", "ignore"), na_action="ignore")


# So marked, it runs once for a row, even where its result is both filtered and returned.
_whole_characters = _whole_characters.asNondeterministic()


def without_repeated_strings(docs: DataFrame, length: int = 200, keep_first: bool = False,
                             min_words: int = 0) -> DataFrame:
    """``docs`` with the strings that ``string_digest`` counts cut out of ``text``.

    Characters that a cut leaves incomplete go too. A column ``n_chars`` is
    brought up to date. With ``keep_first`` one place of each string keeps it.
    Documents that a cut leaves with fewer than ``min_words`` words are
    dropped; those without a cut stay, however short, empty or null.
    """
    keyed = docs.select(document_key(docs["doc_id"], docs["text"]).alias("key"), F.struct("*").alias("document"))
    uncut = F.col("n_removed").isNull()
    text = F.when(uncut, F.col("document.text")).otherwise(_whole_characters("kept_text"))
    joined = keyed.join(shortened_texts(docs, length, keep_first), "key", "left").select(
        "document", "n_removed", text.alias("new"))
    if min_words:
        joined = joined.where(uncut | (F.regexp_count("new", F.lit(r"[^\x20\x09-\x0D]+")) >= min_words))
    changed = {"text": F.col("new"), "n_chars": F.when(uncut, F.col("document.n_chars"))
               .otherwise(F.char_length("new"))} if "n_chars" in docs.columns else {"text": F.col("new")}
    return joined.select(*[changed.get(c, F.col(f"document.`{c}`")).cast(docs.schema[c].dataType).alias(c)
                           for c in docs.columns])
