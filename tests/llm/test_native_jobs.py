"""Phrase search, quality rules and shards against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

from skirmish.llm import decontamination, quality_rules, sharding


def plain_words(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abÉé1", k=rng.randint(1, 4))) for _ in range(60)]
    items = [(i, " ".join(rng.choices(words, k=k)), 0) for i, k in enumerate([30, 12, 10, 9, 2, 1, 25])]
    items += [(7, None, 0), (8, "!!", 0), (9, items[1][1], 0), (None, items[2][1], 0), (11, "zz yy xx zz yy xx", 0)]
    docs: list = [None, "", "...", "zz yy xx zz yy xx zz yy xx", "x " * 3000]
    for _ in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 40)))]
        if rng.random() < 0.6:
            text = (rng.choice(items)[1] or "").split(" ")
            cut = rng.randint(0, max(0, len(text) - 10))
            parts.append("-".join(text[cut:cut + rng.randint(8, 20)]).upper() if rng.random() < 0.3 else " ".join(text))
        rng.shuffle(parts)
        docs.append("\n".join(parts))
    docs.append(docs[-1])
    rows = [(i * 3, t, "x") for i, t in enumerate(docs)]
    return (rows, items, spark.createDataFrame(rows, "doc_id bigint, text string, key string").repartition(3),
            spark.createDataFrame(items, "item_id bigint, text string, phrase int"))


def test_contamination_equals_plain_search(corpus):
    rows, items, docs, benchmark = corpus
    phrases = [(str(i) if i is not None else None, w[k:k + 10]) for i, t, _ in items if (w := plain_words(t))
               for k in range(max(1, len(w) - 9))]
    got = {r.doc_id: r for r in decontamination.contamination(docs, benchmark).collect()}
    for doc_id, text, _ in rows:
        words, hit, found = plain_words(text), set(), set()
        for item, phrase in phrases:
            for k in range(len(words) - len(phrase) + 1):
                if words[k:k + len(phrase)] == phrase:
                    hit |= set(range(k, k + len(phrase)))
                    found |= {item} - {None}
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        r = got[doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (
            len(words), len(hit), len(found), digest, bool(hit)), text
    assert len(got) == len(rows)
    clean = decontamination.clean_documents(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, r in got.items() if not r.contaminated}
    assert decontamination.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert decontamination.contamination(docs.limit(0), benchmark).count() == 0


def test_proximity_lets_terms_shift(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a x b c d"), (3, "a x x x b c d"), (4, "d c b")],
                                 "doc_id bigint, text string")
    phrases = decontamination.benchmark_phrases(spark.createDataFrame([(0, "a b c d")], "item_id int, text string"))
    for slop, expected in ((0, {1}), (1, {1, 2}), (3, {1, 2, 3})):
        matches, lengths = decontamination.phrase_matches(docs, phrases, slop)
        assert {r.doc_id for r in lengths.join(matches, "key").collect()} == expected


def test_text_statistics_equal_plain_counts(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a b", "a b c", "a b c a b c", "x " * 2000, "l 1\nl 1\n\n\nl 2\nl 1", "## a|b <c> é$ %"]
    texts += ["\n".join(" ".join(rng.choices(["a", "b", "cc", "é#"], k=4)) for _ in range(12)) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: tuple(r)[1:] for r in quality_rules.text_statistics(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert got[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                          len(lines) - len(set(lines)), len(repeated)), repr(text)


def test_rules_hold_out(spark, small_dir):
    """Learned on two thirds of the labels, the rules must be right on the rest."""
    docs = spark.read.parquet(f"{small_dir}/../sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/../sf0.01/labels.parquet")
    seen = quality_rules.quality_verdicts(docs, labels.where("pmod(xxhash64(doc_id), 3) > 0"))
    held_out = seen.join(labels.where("pmod(xxhash64(doc_id), 3) = 0"), "doc_id").where("not base_failed").collect()
    assert sum(r.kept == (r.quality == 1) for r in held_out) >= 0.95 * len(held_out) > 0
    unlabelled = quality_rules.quality_verdicts(docs, labels.limit(0))
    assert unlabelled.where("kept = base_failed").count() == 0
    assert quality_rules.good_documents(docs, labels.limit(0)).columns == docs.columns


def test_shards_are_exact_and_gapless(spark, corpus):
    rows, _, docs, _ = corpus
    out = sharding.shard_documents(docs, n_shards=7, seed=3).collect()
    assert sorted(r.doc_id for r in out) == sorted(i for i, _, _ in rows)
    sizes = Counter(r.shard for r in out)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and set(sizes) == set(range(7))
    for shard, n in sizes.items():
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(n))
    by_id = {r.doc_id: r for r in out}
    for i, text, _ in rows:
        data = (text or "").encode()
        assert (by_id[i].size, by_id[i].text_crc32) == (len(data) + 8, zlib.crc32(data))
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_hypergeometric_draws():
    rng = random.Random(1)
    draws = Counter(sharding.hypergeometric(rng, 3, 5, 4) for _ in range(20_000))
    for k, ways in {0: 5, 1: 30, 2: 30, 3: 5}.items():
        assert abs(draws[k] / 20_000 - ways / 70) < 0.02
    assert 0.9e6 < sharding.hypergeometric(rng, 10**9, 10**10, 11 * 10**6) < 1.1e6
