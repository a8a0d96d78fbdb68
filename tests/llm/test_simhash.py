"""Fingerprints and groups against a plain version, on made-up texts."""

from __future__ import annotations

import random

import xxhash

from skirmish.llm.simhash import connected_components, near_duplicate_groups


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdÉE", k=rng.randint(1, 7))) for _ in range(500)]
    texts: list[str | None] = [None, "", " \n", "One", "one", "two words", "x " * 4000]
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(3, 400))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 2, 25])):
            changed = list(base)
            changed[rng.randrange(len(changed))] = rng.choice(words)
            texts.append("  ".join(changed))
            base = changed if rng.random() < 0.5 else base
    rng.shuffle(texts)
    rows = [(i * 11 + 5, t, 1) for i, t in enumerate(texts)]
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    root = {i: i for i in prints}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    expected = {i: (f"{p:016x}", find(i)) for i, p in prints.items()}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, root int").repartition(4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == expected
    assert len(set(expected.values())) < len(rows)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).selectExpr("id * 37 % 211 AS a", "(id + 1) * 37 % 211 AS b")
    roots = connected_components(links).collect()
    assert len(roots) == 199 and {r.root for r in roots} == {min(i * 37 % 211 for i in range(1, 201))}
