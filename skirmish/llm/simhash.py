"""Near duplicates by 64-bit similarity fingerprints, matched at covering-code anchors.

Fingerprints that differ in at most three bits differ in at most one bit of
one of their 32-bit halves. The codewords of the perfect (31, 26) Hamming
code are the anchors of a half (its top bit is left out): every 31-bit value
lies within one bit of exactly one anchor. A fingerprint is sent to every
anchor within covering radius plus threshold, 1 + 1 bits, of each half: 16
anchors, or one if it is an anchor itself. Two fingerprints that agree up to
one bit in a half meet at an anchor, where all their 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skirmish.session import materialize

MAX_DISTANCE = 3
ROWS_PER_PART = 1_000_000
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: For each non-zero syndrome, the pairs of bit numbers (from 1) that correct it.
PAIRS = np.array([[0] * 15] + [[(1 << (i - 1)) | (1 << ((i ^ s) - 1)) for i in range(1, 32) if i < i ^ s]
                               for s in range(1, 32)], np.uint32)


def fingerprint(text: bytes, width: int = 3) -> int:
    """Majority bits of the XXH64 values (seed 42) of all ``width``-word shingles, repeats included."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    digest = xxhash.xxh64_digest
    if len(words) <= width:
        hashes = digest(line, 42)
    else:
        hashes = b"".join([digest(line[a:b], 42) for a, b in zip(starts[:-width + 1 or None].tolist(),
                                                                 ends[width - 1:].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    ones = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a bigint) of every document."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), width) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(compute, "doc_id bigint, fingerprint bigint")


def anchors(halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (index, anchor) pairs with the anchor within two bits of the half's lower 31 bits."""
    low = halves & np.uint32(0x7FFFFFFF)
    syndrome = np.zeros(len(low), np.uint32)
    for i in range(1, 32):
        syndrome ^= (low >> np.uint32(i - 1) & np.uint32(1)) * np.uint32(i)
    off = np.flatnonzero(syndrome)
    nearest = low.copy()
    nearest[off] ^= np.uint32(1) << (syndrome[off] - np.uint32(1))
    further = (low[off, None] ^ PAIRS[syndrome[off]]).ravel()
    return np.r_[np.arange(len(low)), np.repeat(off, 15)], np.r_[nearest, further]


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 and links a-b, the smallest node that each can reach."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while (new[new] != new).any():
            new = new[new]
        new = new[label]
        if (new == label).all():
            return label
        label = new


def _linked(values: np.ndarray, at: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Component of each value, given which values (``at``) stand at which anchors (``place``).

    Values at one anchor are compared at growing distances in the sorted
    order; an anchor whose values are all connected already is left.
    """
    order = np.lexsort((at, place))
    at, place = at[order], place[order]
    label = np.arange(len(values))
    active, step, a, b = np.arange(len(at)), 1, [], []
    while True:
        active = active[active + step < len(at)]
        active = active[place[active] == place[active + step]]
        if not len(active):
            break
        x, y = at[active], at[active + step]
        near = np.bitwise_count(values[x] ^ values[y]) <= MAX_DISTANCE
        a.append(x[near])
        b.append(y[near])
        if step & (step - 1) == 0:
            label = smallest_reachable(len(values), np.r_[label, *a], np.r_[np.arange(len(values)), *b])
            a, b = [], []
            first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
            group = np.cumsum(np.r_[False, place[1:] != place[:-1]])
            split = np.minimum.reduceat(label[at], first) != np.maximum.reduceat(label[at], first)
            active = active[split[group[active]]]
        step += 1
    return smallest_reachable(len(values), np.r_[label, *a], np.r_[np.arange(len(values)), *b])


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect every two ``fingerprint`` values of up to three differing bits.

    Only enough links to connect each anchor's groups are returned, never all
    pairs.
    """
    n_parts = max(1, 32 * prints.count() // ROWS_PER_PART)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for half in (0, 1):
                at, anchor = anchors((values >> np.uint64(32 * half)).astype(np.uint32))
                key = anchor.astype(np.int64) * 2 + half
                part = (key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(n_parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.astype(np.int32)), pa.array(key), pa.array(values[at].view(np.int64))],
                    ["part", "anchor", "fingerprint"])

    def compare(table: pa.Table) -> pa.Table:
        values, at = np.unique(table["fingerprint"].to_numpy().view(np.uint64), return_inverse=True)
        label = _linked(values, at, table["anchor"].to_numpy())
        tied = np.flatnonzero(label != np.arange(len(values)))
        return pa.table({"a": values[tied].view(np.int64), "b": values[label[tied]].view(np.int64)})

    return (prints.select("fingerprint").mapInArrow(send, "part int, anchor bigint, fingerprint bigint")
            .groupBy("part").applyInArrow(compare, "a bigint, b bigint"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node of the links ``a``-``b``.

    Alternates the large-star and small-star steps, each a minimum per node
    and a join, until nothing changes. The links of every round are written
    to the checkpoint folder.
    """
    def star(links: DataFrame, large: bool) -> DataFrame:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        if not large:
            both = both.where("b < a")
        low = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "links")
        joined = both.join(low, "a")
        if large:
            moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low"))
        return materialize(moved.where("a <> b").distinct(), "links")

    def mark(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct(), "links")
    before = None
    while (now := mark(links)) != before:
        before = now
        links = star(star(links, large=True), large=False)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicate_groups(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in up to three bits are linked;
    ``component_id`` is the smallest id a document can reach, its own
    included. Texts without words share the fingerprint zero; repeated rows
    are each returned.
    """
    prints = materialize(fingerprints(docs, width), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = connected_components(fingerprint_links(distinct))
    rooted = materialize(distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
                         .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "fingerprints")
    smallest = materialize(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "fingerprints")
    groups = materialize(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprints")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
