"""Token ids and counts against the tokenizer libraries, on stored and made-up texts."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from skirmish.llm import bpe

ODD = ["", " ", "  two  spaces ", "a\n\n b\t", "ÉCOLE don't I'LL we're 123 1.5_x", "x" * 3000, "<|endoftext|> a",
       "<s>a</s>", "▁a ▁ b", "İstanbul ＡＢ ﬁ ², 東京 é ß ẞ Σς", "　 \x00 \x85 ​", "🙂🙂 z", "....,,, !!??", "\r\n",
       "a" + " " * 40 + "b", "Ünïcödé  naïve", "$$$ *** aaaaaaaa bbbb"]


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    stored = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    rng = random.Random(1)
    mixed = ["".join(rng.choices("ab cD'sé1., \n_▁東", k=60)) for _ in range(200)]
    return [*stored, *ODD, *mixed, None]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, n_tokens int")


def test_encoding_equals_the_tokenizer(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = bpe.tokenizer(path)
    rows = {r.doc_id: r for r in bpe.encode_documents(docs, path, lexicon_words=300).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert (rows[i].ids, rows[i].n_tokens) == (" ".join(map(str, ids)), len(ids)), repr(text)[:80]
        assert rows[i].decoded == plain.decode(ids, skip_special_tokens=False), repr(text)[:80]


def test_lexicon_is_exact_and_shares_suffixes():
    words = {"walking": [1], "talking": [2, 3], "walk": [4], "é": [5, 6, 7], "talk": [8]}
    compiled = bpe.compile_lexicon(words)
    asked = [*words, "wal", "walkingg", "", "x", "ta"]
    assert bpe.Lexicon(compiled)(asked) == [*words.values(), None, None, None, None, None]
    assert compiled[4] < sum(len(w.encode()) for w in words)
    assert bpe.Lexicon(bpe.compile_lexicon({}))(["a"]) == [None]
