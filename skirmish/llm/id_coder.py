"""A range coder for token ids that mixes predictions of orders 0 to 2.

Ids are cut into blocks that are coded on their own: each starts with a fresh
model and carries a CRC-32 of its ids. For every id, order 2 and order 1 each
name the id that followed last time in the same context, and order 0 gives
the file's id frequencies. The three share the coding interval by how often
each order has been right in this block so far. All blocks of a file advance
together, one id at a time, as NumPy vectors.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 2048
SLOTS = 512
TOTAL_BITS, ORDER0_BITS = 24, 18
SPARE = 1 << 20  # the part of the interval that order 0 always has
U = np.uint64


class _Model:
    """What each block has seen so far: the last follower of each context, and hit counts."""

    def __init__(self, blocks: int, counts: np.ndarray):
        self.row = np.arange(blocks) * SLOTS
        self.followers = [np.zeros(blocks * SLOTS, np.uint32) for _ in range(2)]  # id * 4 + confidence
        self.hits = [np.full(blocks * 4, 1, np.int64) for _ in range(2)]
        self.tries = [np.full(blocks * 4, 3, np.int64) for _ in range(2)]
        self.states = np.arange(blocks) * 4
        self.one = np.zeros(blocks, np.uint32)
        self.context = np.zeros(blocks, np.uint32)
        self.starts = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)

    def predict(self) -> None:
        """Guesses of orders 1 and 2 and the widths of their intervals."""
        slots = (self.one * np.uint32(2654435761) >> np.uint32(23),
                 self.context * np.uint32(2246822519) >> np.uint32(23))
        self.at = [self.row + s for s in slots]
        self.entry = [f[a] for f, a in zip(self.followers, self.at)]
        self.guess = [(e >> np.uint32(2)).astype(np.int64) for e in self.entry]
        self.state = [self.states + (e & np.uint32(3)) for e in self.entry]
        free = (1 << TOTAL_BITS) - SPARE
        wide2 = self.hits[1][self.state[1]] * free // self.tries[1][self.state[1]]
        wide1 = self.hits[0][self.state[0]] * (free - wide2) // self.tries[0][self.state[0]]
        self.wide = [wide1, wide2]
        self.rest = (1 << TOTAL_BITS) - wide1 - wide2

    def order0(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = self.starts[ids] * self.rest >> ORDER0_BITS
        last = self.starts[ids + 1] * self.rest >> ORDER0_BITS
        return first, last - first

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each id's share of the coding interval."""
        first, width = self.order0(ids)
        by2, by1 = ids == self.guess[1], ids == self.guess[0]
        start = np.where(by2, 0, np.where(by1, self.wide[1], self.wide[0] + self.wide[1] + first))
        return start, np.where(by2, self.wide[1], np.where(by1, self.wide[0], width))

    def learn(self, ids: np.ndarray) -> None:
        small = ids.astype(np.uint32)
        for k in (0, 1):
            hit = ids == self.guess[k]
            self.hits[k][self.state[k]] += hit
            self.tries[k][self.state[k]] += 1
            entry = self.entry[k]
            self.followers[k][self.at[k]] = np.where(hit, np.minimum(entry + np.uint32(1), entry | np.uint32(3)),
                                                     small << np.uint32(2))
        self.context = self.one * np.uint32(65599) + small
        self.one = small


def _renormalise(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Blocks whose upper 32 bits are settled, or made so by narrowing the interval."""
    settled = (low ^ (low + width)) < U(1 << 32)
    narrow = ~settled & (width < U(1 << 28))
    width[narrow] = (U(0) - low[narrow]) & U((1 << 28) - 1)
    return np.flatnonzero(settled | narrow)


def _frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur and their shares of 2^18, none of them zero."""
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    total = 1 << ORDER0_BITS
    share = 1 + counts[used] * (total - len(used)) // counts.sum()
    share[np.argmax(share)] += total - share.sum()
    return used, share


def compress(ids: np.ndarray) -> bytes:
    """Code the ids (each below 2^18 - 1)."""
    if not len(ids):
        return struct.pack("<III", 0, 0, 0)
    if ids.max() >= (1 << ORDER0_BITS) - 1:
        raise ValueError(f"ids must be below {(1 << ORDER0_BITS) - 1}")
    blocks = -(-len(ids) // BLOCK_IDS)
    steps = min(BLOCK_IDS, len(ids))
    padded = np.full(blocks * steps, ids[-1], np.uint32)
    padded[:len(ids)] = ids
    table = padded.reshape(blocks, steps)
    sums = np.array([zlib.crc32(b) for b in table.astype("<u4")], "<u4")
    used, share = _frequencies(padded)
    counts = np.zeros(int(used[-1]) + 1, np.int64)
    counts[used] = share
    model = _Model(blocks, counts)
    low, width = np.zeros(blocks, U), np.full(blocks, 2**64 - 1, U)
    out, size = np.zeros((blocks, steps + 2), "<u4"), np.zeros(blocks, np.int64)
    for now in np.ascontiguousarray(table.T):
        now = now.astype(np.int64)
        model.predict()
        start, share = model.interval(now)
        width >>= U(TOTAL_BITS)
        low += start.astype(U) * width
        width *= share.astype(U)
        ready = _renormalise(low, width)
        out[ready, size[ready]] = low[ready] >> U(32)
        size[ready] += 1
        low[ready] <<= U(32)
        width[ready] <<= U(32)
        model.learn(now)
    rows = np.arange(blocks)
    out[rows, size], out[rows, size + 1] = low >> U(32), low & U(0xFFFFFFFF)
    size += 2
    body = out[np.arange(steps + 2) < size[:, None]]
    return b"".join([struct.pack("<III", len(ids), len(used), steps), used.astype("<u4").tobytes(),
                     counts[used].astype("<u4").tobytes(), sums.tobytes(), size.astype("<u4").tobytes(), body.tobytes()])


def decompress(data: bytes) -> np.ndarray:
    """The ids of ``compress``; raises ValueError if a block's checksum is wrong."""
    n, n_used, steps = struct.unpack_from("<III", data)
    if not n:
        return np.zeros(0, np.uint32)
    blocks = -(-n // steps)
    words = np.frombuffer(data, "<u4", offset=12)
    used, share, sums, size, body = np.split(words, np.cumsum([n_used, n_used, blocks, blocks]))
    counts = np.zeros(int(used[-1]) + 1, np.int64)
    counts[used] = share
    find = np.repeat(np.arange(len(counts)), counts)
    model = _Model(blocks, counts)
    low, width = np.zeros(blocks, U), np.full(blocks, 2**64 - 1, U)
    place = np.cumsum(size.astype(np.int64)) - size
    code = body[place].astype(U) << U(32) | body[place + 1]
    place += 2
    table = np.zeros((steps, blocks), "<u4")
    for step in range(steps):
        model.predict()
        width >>= U(TOTAL_BITS)
        value = np.minimum((code - low) // width, U((1 << TOTAL_BITS) - 1)).astype(np.int64)
        wide1, wide2 = model.wide
        rest = np.maximum(value - wide1 - wide2, 0)
        now = np.where(value < wide2, model.guess[1], np.where(
            value < wide1 + wide2, model.guess[0], find[(((rest + 1) << ORDER0_BITS) - 1) // model.rest]))
        start, share = model.interval(now) if now.max() < len(counts) else (None, None)
        if start is None:
            raise ValueError("the coded ids are damaged")
        low += start.astype(U) * width
        width *= share.astype(U)
        ready = _renormalise(low, width)
        code[ready] = code[ready] << U(32) | body[np.minimum(place[ready], len(body) - 1)]
        place[ready] += 1
        low[ready] <<= U(32)
        width[ready] <<= U(32)
        model.learn(now)
        table[step] = now
    ids = np.ascontiguousarray(table.T)
    if [zlib.crc32(b) for b in ids] != sums.tolist():
        raise ValueError("the coded ids are damaged")
    return ids.ravel()[:n]
