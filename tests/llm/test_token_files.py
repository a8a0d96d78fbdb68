"""Coded token files: exact round trips, damage, and equality with the tokenizer."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from skirmish.llm import token_files
from skirmish.llm.bpe import tokenizer
from skirmish.llm.id_coder import compress, decompress


@pytest.mark.parametrize("n", [0, 1, 5, 2047, 2048, 2049, 50_000])
def test_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 50257, n), rng.zipf(1.3, n) % 50257, np.full(n, 7), np.arange(n) % 3):
        assert (decompress(compress(ids)) == ids).all()


def test_repeats_are_cheap_and_damage_is_found():
    ids = np.tile(np.random.default_rng(1).integers(0, 50257, 200), 200)
    data = compress(ids)
    assert len(data) < ids.size
    broken = bytearray(data)  # deliberately corrupted for the test
    broken[-4000] ^= 16
    with pytest.raises(ValueError):
        decompress(bytes(broken))


def test_files_hold_every_document_in_order(spark, small_dir, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 100_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    stored = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    odd = [(-5, None), (-4, ""), (-3, "a<|endoftext|>b"), (10**12, "  x \n\n y\t\r\n ²東 it's"), (-2, "z" * 9000)]
    docs = stored.union(spark.createDataFrame(odd, "doc_id bigint, text string"))
    plain, start = tokenizer(path), 0
    rows = {r.doc_id: r for r in token_files.token_file_index(docs, path).collect()}
    texts = sorted((r.doc_id, r.text) for r in docs.collect())
    for doc_id, text in texts:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        row = rows[doc_id]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert len(rows) == len(texts)
    assert token_files.token_file_index(docs.limit(0), path).count() == 0
