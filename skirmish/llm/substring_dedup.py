"""Removing word passages that an earlier document already has.

A relative Lempel-Ziv parse: documents are ordered by id and cut into
reference blocks whose word windows are indexed, and each document is
factored greedily against all earlier documents. A factor grows word by word
as long as every window that it would contain is indexed there, so a factor
ends exactly where the next window is new; factors of at least one window's
length are duplicate spans, shorter ones are kept as literals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skirmish.llm.shared_keys import (BASE, BLOCK_BYTES, SpanHashes, count_bytes, mixed, range_block,
                                      shared_strings, texts_of)

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
RESULT = "doc_id bigint, n_words bigint, n_removed bigint, n_spans bigint, kept_text binary"


def _word_windows(table: pa.Table, width: int) -> tuple[np.ndarray, ...]:
    """First word and hash of every window, and the document of every word."""
    data, bounds = texts_of(table)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACES[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]  # words end where a document ends
    first[cuts] |= inside[1:-1][cuts]
    last[cuts - 1] |= inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    doc = np.searchsorted(bounds, starts, "right") - 1
    if len(starts) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), doc
    words = SpanHashes(data)(starts, ends)
    n = len(words) - width + 1
    keys = np.zeros(n, np.uint64)
    for k in range(width):
        keys = keys * np.uint64(BASE) + words[k:k + n]
    whole = np.flatnonzero(doc[:n] == doc[width - 1:])
    return whole, mixed(keys[whole]), doc


def remove_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove words covered by a ``width``-word window that a document of smaller id has.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``n_spans`` and
    ``kept_text``, the remaining words joined by one space, in UTF-8. Windows
    are judged on the input. Null texts have no words; rows without an id are
    never changed and count as the earliest; rows that share an id do not
    remove each other's words.
    """
    total = count_bytes(docs)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    block = range_block(docs, max(1, total // BLOCK_BYTES))
    blocks = rows.withColumn("block", block)

    def asked(table: pa.Table) -> np.ndarray:
        return np.unique(_word_windows(table, width)[1])

    def factors(table: pa.Table, known: np.ndarray, _: pa.Table) -> pa.Table:
        out = []
        if table.num_rows:
            ids = np.array([-2**63 if i is None else i for i in table["doc_id"].to_pylist()], np.int64)
            starts, keys, doc = _word_windows(table, width)
            distinct, which = np.unique(keys, return_inverse=True)
            oldest = np.full(len(distinct), 2**63 - 1, np.int64)
            np.minimum.at(oldest, which, ids[doc[starts]])
            found = starts[known[which] | (oldest[which] < ids[doc[starts]])]
            change = np.zeros(len(doc) + 1, np.int64)
            np.add.at(change, found, 1)
            np.add.at(change, found + width, -1)
            gone = np.cumsum(change)[:-1] > 0
            cuts = np.searchsorted(doc, np.arange(table.num_rows + 1))
            for i, text in enumerate(table["text"]):
                words, lost = text.as_py().split(), gone[cuts[i]:cuts[i + 1]]
                n, spans = int(lost.sum()), 0
                if n:
                    spans = int(lost[0]) + int((lost[1:] & ~lost[:-1]).sum())
                    words = [words[k] for k in np.flatnonzero(~lost)]
                out.append((len(lost), n, spans, b" ".join(words)))
        columns = list(zip(*out)) or [()] * 4
        return pa.table({"doc_id": table["doc_id"].cast(pa.int64()),
                         **{name: pa.array(c, pa.int64())
                            for name, c in zip(("n_words", "n_removed", "n_spans"), columns)},
                         "kept_text": pa.array(columns[3], pa.binary())})

    return shared_strings(blocks, asked, factors, RESULT, n_keys=total // 6, earlier=True)


def passage_digest(docs: DataFrame, width: int = 13) -> DataFrame:
    """The counts of ``remove_repeated_passages`` with the kept text's SHA-256 in place of the text."""
    return remove_repeated_passages(docs, width).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "n_spans")
