"""Repeated passages and strings against brute force, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from skirmish.llm import shared_keys
from skirmish.llm.substring_dedup import passage_digest
from skirmish.llm.suffix_dedup import COVER, PERIOD, string_digest, without_repeated_strings
from skirmish.llm.text import document_key


def texts() -> list[tuple[int, str | None, str]]:
    """Random words with planted copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=70))
    out: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(0, 300))) for _ in range(60)]
    out += [out[3], out[3], out[5], None, "", " \n\t ", "x" * 5000, "ab " * 900, passage]
    out += [f"{a} {passage}\n{b}" for a, b in zip(out[10:20], out[20:30])]
    out += [out[7].replace("a", "b", 3) + "tail", passage[:199], passage[5:205]]
    rng.shuffle(out)
    return [(i * 7 % 1009, t, "clash") for i, t in enumerate(out)]


@pytest.fixture(params=[4_000_000, 3_000])
def block_bytes(request, monkeypatch):
    import skirmish.llm.substring_dedup as words
    import skirmish.llm.suffix_dedup as strings
    for module in (shared_keys, words, strings):
        monkeypatch.setattr(module, "BLOCK_BYTES", request.param)
    return request.param


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, block string").repartition(5)


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_repeated_passages_match_brute_force(spark, block_bytes):
    rows = texts()
    split = {i: (t or "").encode().split() for i, t, _ in rows}
    oldest: dict = {}
    for i, w in split.items():
        for k in range(len(w) - 12):
            key = tuple(w[k:k + 13])
            oldest[key] = min(i, oldest.get(key, i))
    expected = {}
    for i, w in split.items():
        gone = {k + j for k in range(len(w) - 12) if oldest[tuple(w[k:k + 13])] < i for j in range(13)}
        expected[i] = (len(w), len(gone), sha(b" ".join(x for k, x in enumerate(w) if k not in gone)))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passage_digest(frame(spark, rows)).collect()}
    assert got == expected
    assert any(v[1] for v in expected.values())


def test_repeated_strings_match_brute_force(spark, block_bytes):
    rows = texts()
    data = {i: (t or "").encode() for i, t, _ in rows}
    seen: dict = {}
    for t in data.values():
        for k in range(len(t) - 199):
            seen[t[k:k + 200]] = seen.get(t[k:k + 200], 0) + 1
    expected = {}
    for i, t in data.items():
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if seen[t[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        runs = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        expected[i] = (len(t), sum(gone), runs, sha(bytes(b for b, g in zip(t, gone) if not g)))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in string_digest(frame(spark, rows)).collect()}
    assert got == expected


def test_one_place_of_each_string_stays(spark, block_bytes):
    rows = texts()
    docs = frame(spark, rows + rows[:9])
    kept = {r.doc_id: r.text for r in without_repeated_strings(docs, keep_first=True).collect()}
    passage = max((t for _, t, _ in rows if t and len(t) > 250), key=lambda t: sum(t in (u or "") for _, u, _ in rows))
    assert sum(passage in (t or "") for _, t, _ in rows) > 10
    assert sum(passage in (t or "") for t in kept.values()) == 1
    if block_bytes < 4_000_000:
        return
    # In one block the order of the documents is that of their keys.
    keyed = frame(spark, rows)
    keys = keyed.select(document_key(keyed["doc_id"], keyed["text"]).alias("key"), "doc_id")
    ids = [r.doc_id for r in keys.orderBy("key").collect()]
    by_id, first = {i: t for i, t, _ in rows}, {}
    for i in ids:
        data = (by_id[i] or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 199):
            doc, at = first.setdefault(data[k:k + 200], (i, k))
            if (doc, at) != (i, k):
                start = max(k, at + 200) if doc == i else k
                gone[start:k + 200] = b"\1" * (k + 200 - start)
        left = bytes(b for b, g in zip(data, gone) if not g).decode("utf-8", "ignore")
        assert kept[i] == (left if by_id[i] is not None else None)


def test_texts_cut_short_are_dropped(spark):
    """Made-up texts that share one string; the short one without a cut stays."""
    shared = "many words " * 30
    docs = spark.createDataFrame([(1, "own " * 9 + shared), (2, "few " * 8 + shared), (3, "short"),
                                  (4, None), (5, shared)], "doc_id bigint, text string")
    got = without_repeated_strings(docs, min_words=9)
    assert {r.doc_id for r in got.collect()} == {1, 3, 4}


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert passage_digest(empty).count() == string_digest(empty).count() == 0


def test_cover_reaches_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_cut_texts_keep_their_own_replacement_characters(spark):
    """Only characters that a cut breaks are dropped; made-up texts share one string."""
    shared = "é" * 150
    docs = spark.createDataFrame([(1, "a\ufffdb " + shared), (2, shared + " c\ufffd"), (3, "x" + shared[:100] + "\ufffd")],
                                 "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in without_repeated_strings(docs).collect()}
    assert got == {1: "a\ufffdb ", 2: " c\ufffd", 3: "x\ufffd"}
