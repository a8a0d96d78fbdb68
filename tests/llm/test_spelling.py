"""Spelling groups against a comparison of all words, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

from skirmish.llm.spelling import letter_runs, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def made_up_words(rng: random.Random) -> list[str]:
    words = {"".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(250)}
    for word in list(words):
        k = rng.randrange(len(word))
        words.add(word[:k] + rng.choice(["", "b", "ÿ" + word[k]]) + word[k + 1:])
    return sorted(words)


def test_near_words_equal_comparing_all(spark):
    words = made_up_words(random.Random(3))
    got = {tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_variants_equal_plain_version(spark):
    rng = random.Random(4)
    counts = {w: rng.choice([1, 4, 5, 6, 25, 30, 130, 700]) for w in made_up_words(rng)}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",), ("ab",)] * 9
    rng.shuffle(rows)
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    got = spelling_variants(spark.createDataFrame(rows, "word string")).collect()
    assert len(got) == len(counts)
    for r in got:
        root = r.word
        while form[root]:
            root = form[root]
        assert tuple(r) == (r.word, form[r.word], root, counts[r.word], len(near[r.word]), counts.get(form[r.word]))
    assert any(form[form[w]] for w in form if form[w])
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_runs_of_letters(spark):
    texts = [None, "", "Éa-B c1d", "÷×A_ÿĀb", "x" * 40_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    expected = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            expected[i, "".join(c.lower() if "A" <= c <= "Z" else c for c in run)] += 1
    assert Counter(tuple(r) for r in letter_runs(docs).collect()) == expected
