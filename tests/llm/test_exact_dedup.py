"""Exact copies against plain grouping, on made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from skirmish.llm.exact_dedup import mark_copies, without_copies
from skirmish.llm.text import ASCII_UPPER


def normal(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ASCII_UPPER, ASCII_UPPER.lower()))


@pytest.mark.parametrize("share", [0.001, 0.2])
def test_copies_equal_plain_grouping(spark, share):
    rng = random.Random(5)
    texts = [None, "", "É a", "é a", "É A", "long " * 5000, "LONG " * 5000]
    texts += ["Hot text"] * 150 + ["hot TEXT"] * 50 + [f"t{rng.randint(0, 90)}" for _ in range(200)]
    rows = [(i * 7 % 1009, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row int").repartition(5)
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[normal(text)].append(doc_id)
    got = {r.doc_id: r for r in mark_copies(docs, share).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        ids = groups[normal(text)]
        assert tuple(got[doc_id]) == (doc_id, max(ids), len(ids), doc_id == max(ids),
                                      hashlib.sha256(normal(text).encode()).hexdigest())
    kept = without_copies(docs, share)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in groups.values())


def test_odd_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "A"), (4, "b"), (4, "b"), (None, "b"), (5, "c")],
                                 "doc_id bigint, text string")
    marked = mark_copies(docs).collect()
    assert sorted((r.text_sha256, r.group_size) for r in marked if r.kept) == sorted(
        (hashlib.sha256(t).hexdigest(), n) for t, n in ((b"a", 2), (b"b", 3), (b"c", 1)))
    assert {r.keep_id for r in marked} == {None, 4, 5}
    assert without_copies(docs).count() == 3
    assert mark_copies(docs.limit(0)).count() == without_copies(docs.limit(0)).count() == 0
