"""The manifest against a tree built by hand, on made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

from skirmish.llm.manifest import verify_received

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, received string, node string, id int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node what stands before and after it on each level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                beside = "".join(nodes[run[0]:k]), "".join(nodes[k + 1:run[-1] + 1])
                for i in under[k]:
                    paths[i].append(beside)
        under = [[i for k in run for i in under[k]] for run in runs]
        nodes = [sha("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def expected(rows: list[tuple]) -> dict:
    order = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0]))
    languages = [list(g) for _, g in groupby(order, key=lambda r: r[2])]
    trees = [tree([leaf(*r[:5]) for r in g]) for g in languages]
    root, tops = tree([t[0] for t in trees])
    out = {}
    for group, (subroot, paths), top in zip(languages, trees, tops):
        for r, path in zip(group, paths):
            node = leaf(*r[:4], r[5])
            for before, after in path + top:
                node = sha(before + node + after)
            out[r[0]] = (r[0], leaf(*r[:5]), subroot, root, sha("".join(b + a for b, a in path + top)), node, node == root)
    return out


def check(spark, rows: list[tuple]) -> None:
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = verify_received(docs, "received").collect()
    assert {r.doc_id: tuple(r) for r in got} == expected(rows) and len(got) == len(rows)


def test_manifest_equals_a_tree_built_by_hand(spark):
    rng = random.Random(8)
    langs = ["en"] * 1100 + ["de"] * 513 + ["fr"] * 64 + [None] * 9 + ["É", ""]
    rows = []
    for i, lang in enumerate(langs):
        text = rng.choice([None, "", "é:ü", "x" * 9000, f"T{i}"])
        rows.append((i * 31 % 2003, rng.choice([None, "s"]), lang, rng.choice([None, 3]), text,
                     text.lower() if text and rng.random() < 0.5 else text, "n", 1))
    check(spark, rows)


def test_small_and_empty_tables(spark):
    row = (1, None, "en", 2, "A", "A", None, None)
    check(spark, [row])
    check(spark, [row, (2, None, "en", 2, "A", "a", None, None)])
    check(spark, [(i, None, f"l{i}", None, "x", "x", None, None) for i in range(600)])
    docs = spark.createDataFrame([row], SCHEMA)
    assert verify_received(docs.limit(0), "received").count() == 0
    repeated = verify_received(docs.union(docs), "received").collect()
    assert len(repeated) == 2 and all(r.verified for r in repeated)
