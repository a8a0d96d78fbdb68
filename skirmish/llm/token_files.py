"""Token ids of a corpus as compact coded files, in the order of the document ids.

Every row of the written table is one coded file: the ids of a range of
documents, each document closed by an end id, together with the documents'
ids and lengths.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skirmish.llm.bpe import tokenizer
from skirmish.llm.id_coder import compress, decompress
from skirmish.llm.shared_keys import count_bytes, range_block
from skirmish.llm.word_cache import LATIN, UNUSUAL, WordCache, per_worker, slices
from skirmish.session import scratch_path

FILE_BYTES = 4_000_000
SPECIAL = re.compile(r"<\|endoftext\|>|" + UNUSUAL)
PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LATIN}]+| ?[0-9]+| ?[^\\s0-9{LATIN}]+|\\s+(?!\\S)|\\s+")
FILE = "block int, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, data binary"


class TextEncoder:
    """Ids of texts by a byte-level BPE tokenizer; repeated words are merged once.

    Ids are kept as little-endian 32-bit integers in bytes, which take a
    fraction of the memory of Python lists.
    """

    def __init__(self, path: str):
        self.tokenizer = tokenizer(path)
        self.cache = WordCache(self._merge)

    def _merge(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        split = [None if SPECIAL.search(t) else PIECES.findall(t) for t in texts]
        self.cache.learn([words for words in split if words])
        for text, words in zip(texts, split):
            ids = self._merge([text])[0] if words is None else b"".join(map(self.cache.__getitem__, words))
            yield np.frombuffer(ids, "<u4")


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0) -> None:
    """Encode every document, add ``end_id``, and write the coded files to ``path``.

    Null texts hold only the end id; documents without an id come first; rows
    with equal ids keep no stated order among themselves. The tokenizer file
    must be readable on every executor.
    """
    def encode(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id") if not table["doc_id"].null_count else table.take(
            pa.compute.sort_indices(table, [("doc_id", "ascending")], null_placement="at_start"))
        end = np.array([end_id], "<u4")
        found = [np.concatenate([ids, end]) for _, texts in slices(table.to_batches())
                 for ids in per_worker(TextEncoder, tokenizer_path).encode(texts)]
        ids = np.concatenate(found)
        return pa.table({"block": table["block"][:1].cast(pa.int32()), "n_ids": pa.array([len(ids)], pa.int64()),
                         "doc_ids": pa.array([table["doc_id"].to_pylist()], pa.list_(pa.int64())),
                         "lengths": pa.array([[len(f) for f in found]], pa.list_(pa.int64())),
                         "data": pa.array([compress(ids)], pa.binary())})

    block = range_block(docs, max(1, count_bytes(docs) // FILE_BYTES))
    texts = docs.select(block.alias("block"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts.groupBy("block").applyInArrow(encode, FILE).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian 32-bit)."""
    files = spark.read.schema(FILE).parquet(path)
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("block", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, doc_ids, lengths, data in zip(*(batch[c] for c in ("block", "doc_ids", "lengths", "data"))):
                ids = decompress(data.as_py())
                ends = np.cumsum(lengths.values.to_numpy())
                yield pa.RecordBatch.from_arrays([
                    pa.array([block.as_py()] * len(ends), pa.int32()), doc_ids.values,
                    pa.array(ends - lengths.values.to_numpy()), lengths.values,
                    pa.array([i.tobytes() for i in np.split(ids, ends[:-1])], pa.binary())],
                    ["block", "doc_id", "at", "n_tokens", "ids"])

    rows = files.select("block", "doc_ids", "lengths", "data").mapInArrow(
        decode, "block int, doc_id bigint, at bigint, n_tokens bigint, ids binary")
    return rows.join(offsets, "block").select("doc_id", (F.col("first") + F.col("at")).alias("start"),
                                              "n_tokens", "ids")


def token_file_index(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the coded files, read them back, and list where each document's ids lie, with their CRC-32."""
    path = scratch_path(docs.sparkSession, "token_files")
    write_token_files(docs, tokenizer_path, path)
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
