"""Finding strings that several blocks of documents share, without pairing documents.

Documents are dealt into blocks of a few megabytes. Each block hashes the
strings it asks about, drops its own repeats, sorts the hashes and cuts them
by range; one part gathers the hashes of one range from all blocks and
answers each with one bit per hash. A string in millions of documents costs
its part one hash per block, so no string makes a task large. Hashes are 64
bits wide: two different strings are taken for equal with a chance of about
the number of hashes in 2^64.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4_000_000
PART_KEYS = 3_000_000
BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return keys ^ (keys >> np.uint64(32))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class SpanHashes:
    """Hashes of any byte spans of ``data`` in constant time each."""

    def __init__(self, data: np.ndarray):
        if len(_powers["up"]) <= len(data):
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
                steps = np.full(len(data) + 1, base, np.uint64)
                steps[0] = 1
                _powers[name] = np.cumprod(steps, dtype=np.uint64)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * _powers["up"][:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * _powers["down"][starts])


def texts_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated bytes of the ``text`` column and the bounds of each text in them."""
    texts = table["text"].combine_chunks()
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    bounds = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def count_bytes(docs: DataFrame) -> int:
    """UTF-8 bytes of all texts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def range_block(docs: DataFrame, n_blocks: int) -> Column:
    """Number the documents' blocks so that a smaller id never has a larger block."""
    depth = max(1, (n_blocks - 1).bit_length())
    shares = [i / 2**depth for i in range(1, 2**depth)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 20 * 2**depth)).first()[0] or [0] * len(shares)
    # Binary search for the number of bounds at or below the id.
    bounds = F.lit(bounds)
    steps = F.lit([2**i for i in reversed(range(depth))])
    block = F.aggregate(steps, F.lit(0), lambda low, step: F.when(
        F.element_at(bounds, low + step) <= F.col("doc_id"), low + step).otherwise(low))
    return F.coalesce(block, F.lit(0)).cast("int")


def shared_strings(blocks: DataFrame, asked: Callable[[pa.Table], np.ndarray],
                   use: Callable[[pa.Table, np.ndarray, pa.Table], pa.Table], schema: str,
                   n_keys: int, earlier: bool = False, notes: DataFrame | None = None) -> DataFrame:
    """Ask which strings of each block other blocks have, and use the answers.

    ``asked(table)`` gives a block's sorted distinct hashes; ``use(table,
    answers, notes)`` gets one boolean per hash -- whether another block (with
    ``earlier``, one of a smaller number) has it -- and returns the result
    rows. ``n_keys`` is the expected number of hashes and sets the number of
    parts. ``notes`` (``block``, ``doc_id``, ``first``) are handed to the
    blocks they belong to.
    """
    bits = max(1, int(max(1, n_keys // PART_KEYS)).bit_length())
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)

    def ask(table: pa.Table) -> pa.Table:
        keys = asked(table)
        block = table["block"][0].as_py()
        cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
        parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        # Differences of sorted hashes, byte by byte: the leading zeros compress well.
        packed = [np.diff(keys[a:b], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()
                  for _, a, b in parts]
        return pa.table({"block": pa.array([block] * len(parts), pa.int32()),
                         "part": pa.array([i for i, _, _ in parts], pa.int32()),
                         "keys": pa.array(packed, pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        each = [np.cumsum(np.ascontiguousarray(np.frombuffer(k.as_buffer(), np.uint8).reshape(8, -1).T)
                          .view(np.uint64).ravel(), dtype=np.uint64) for k in table["keys"]]
        keys = np.concatenate(each)
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        same = ordered[1:] == ordered[:-1]
        flags = np.zeros(len(keys), bool)
        flags[order[1:][same]] = True
        if not earlier:
            flags[order[:-1][same]] = True
        ends = np.cumsum([len(k) for k in each])
        return pa.table({"block": table["block"], "part": table["part"],
                         "flags": pa.array([np.packbits(f).tobytes() for f in np.split(flags, ends[:-1])],
                                           pa.binary())})

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return use(table, np.zeros(0, bool), answers)
        keys = asked(table)
        flags = np.zeros(len(keys), bool)
        cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
        for part, packed in zip(answers["part"].to_pylist(), answers["flags"]):
            if part is not None:
                a, b = cuts[part], cuts[part + 1]
                flags[a:b] = np.unpackbits(np.frombuffer(packed.as_buffer(), np.uint8), count=b - a)
        return use(table, flags, answers)

    asking = blocks.groupBy("block").applyInArrow(ask, "block int, part int, keys binary")
    answers = asking.groupBy("part").applyInArrow(answer, "block int, part int, flags binary")
    if notes is not None:
        answers = answers.unionByName(notes, allowMissingColumns=True)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finish, schema)
