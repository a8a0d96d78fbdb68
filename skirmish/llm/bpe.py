"""Byte-pair encoding and decoding through a lexicon of frequent words.

The frequent words of the corpus and their token ids are compiled into a
minimal acyclic transducer: words share their prefixes and suffixes, and the
numbers along a word's path add up to its place in the table of ids. The
lexicon is one flat array that every worker maps into memory. Words that it
lacks are merged by the tokenizer itself, so the ids are always exact.
"""

from __future__ import annotations

import os
import re
import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skirmish.llm.word_cache import LATIN, UNUSUAL, WordCache, per_worker, slices
from skirmish.session import materialize

LEXICON_WORDS = 100_000
SPECIAL = re.compile(r"<\|startoftext\|>|<\|endoftext\|>|" + UNUSUAL)
WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LATIN}]+|[0-9]|[^\\s0-9{LATIN}]+")


def tokenizer(path: str) -> Tokenizer:
    """The tokenizer at ``path``, without threads of its own: Spark already runs the workers in parallel."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


def split_words(text: str) -> list[str] | None:
    """The lower-cased words that are merged separately; None for a text with unusual characters."""
    return None if SPECIAL.search(text) else WORDS.findall(text.lower())


def compile_lexicon(words: dict[str, list[int]]) -> np.ndarray:
    """The minimal acyclic transducer from words to ids, as one array of integers."""
    known: dict[tuple, int] = {}
    states: list[tuple] = []  # (is a word's end, ((byte, state), ...))

    def settle(node: list) -> int:
        form = (node[0], tuple(node[1]))
        if form not in known:
            known[form] = len(states)
            states.append(form)
        return known[form]

    ordered = sorted((w.encode(), ids) for w, ids in words.items())
    path, before = [[False, []]], b""
    for word, _ in [*ordered, (b"", [])]:
        shared = len(os.path.commonprefix([word, before]))
        while len(path) > shared + 1:
            done = settle(path.pop())
            path[-1][1].append((before[len(path) - 1], done))
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = path[-1][0] or bool(word)
        before = word
    root = settle(path[0])
    below = []  # words that can be read from each state; children come before parents
    edges = []
    for state, (end, children) in enumerate(states):
        count = int(end)
        for byte, child in children:
            edges.append((state * 256 + byte, child, count))
            count += below[child]
        below.append(count)
    keys, targets, skips = np.array(sorted(edges) or [(-1, 0, 0)], np.int64).T
    ids = [i for _, own in ordered for i in own]
    bounds = np.cumsum([0, *[len(own) for _, own in ordered]])
    parts = [keys, targets, skips, np.array([end for end, _ in states]), bounds, np.array(ids)]
    return np.concatenate([[root, *map(len, parts)], *parts]).astype(np.int64)


class Lexicon:
    """Reads many words at once through a compiled lexicon mapped from a file."""

    def __init__(self, compiled: np.ndarray):
        with tempfile.TemporaryFile() as file:  # has no name, so nothing stays behind
            file.write(compiled.tobytes())
            file.flush()
            data = np.memmap(file, np.int64, "r")
        ends = 7 + np.cumsum(data[1:7])
        self.root = int(data[0])
        self.keys, self.targets, self.skips, self.final, self.bounds, self.ids = (
            data[end - size:end] for end, size in zip(ends, data[1:7]))

    def __call__(self, words: list[str]) -> list[list[int] | None]:
        texts = [w.encode() for w in words]
        sizes = np.array([len(t) for t in texts])
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(texts), np.uint8)
        state, place = np.full(len(texts), self.root), np.zeros(len(texts), np.int64)
        going = np.flatnonzero(sizes)
        lost = np.zeros(len(texts), bool)
        step = 0
        while len(going):
            wanted = state[going] * 256 + data[starts[going] + step]
            edge = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found = self.keys[edge] == wanted
            lost[going[~found]] = True
            going, edge = going[found], edge[found]
            state[going] = self.targets[edge]
            place[going] += self.skips[edge]
            step += 1
            going = going[sizes[going] > step]
        known = ~lost & (self.final[state] == 1)
        return [self.ids[self.bounds[p]:self.bounds[p + 1]].tolist() if ok else None
                for p, ok in zip(place.tolist(), known.tolist())]


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts, at most ``limit``.

    Words of about equal frequency are taken or left together, so a few
    hundred totals settle which words the driver fetches.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                               pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        counts: Counter[str] = Counter()
        for _, texts in slices(batches):
            for text in texts:
                counts.update(split_words(text) or ())
            if len(counts) > 500_000:
                yield flush()
                counts.clear()
        yield flush()

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    level = F.floor(F.log2("n") * 16).cast("int").alias("level")
    repeated = materialize(texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
                           .where("n > 1").select("word", level), "words")
    lowest, taken = None, 0
    for row in sorted(repeated.groupBy("level").count().collect(), reverse=True):
        taken += row["count"]
        if taken > limit:
            break
        lowest = row.level
    return [] if lowest is None else sorted(r.word for r in repeated.where(F.col("level") >= lowest).collect())


class Encoder:
    """Ids of texts from the lexicon, or from the tokenizer where it has no entry."""

    def __init__(self, path: str, compiled: np.ndarray):
        self.tokenizer, self.lexicon = per_worker(tokenizer, path), Lexicon(compiled)
        self.cache = WordCache(self._spell)

    def _merge(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _shown(self, ids: list[int]) -> tuple[str, str]:
        """The ids in decimal and their tokens, each joined by spaces."""
        return " ".join(map(str, ids)), " ".join(map(self.tokenizer.id_to_token, ids))

    def _spell(self, words: list[str]) -> Iterable[tuple[str, str]]:
        found = self.lexicon(words)
        unseen = iter(self._merge([w for w, ids in zip(words, found) if ids is None]))
        return [self._shown(next(unseen) if ids is None else ids) for ids in found]

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """For each text its ids and its decoded text."""
        split = [split_words(t) for t in texts]
        self.cache.learn([words for words in split if words])
        for text, words in zip(texts, split):
            if words is None:
                yield self._shown(self._merge([text])[0])
            elif words:
                ids, tokens = zip(*map(self.cache.__getitem__, words))
                yield " ".join(ids), " ".join(tokens)
            else:
                yield "", ""


def encode_documents(docs: DataFrame, path: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (decimal, joined by spaces) and the ``decoded`` text.

    ``path`` names a tokenizer file with lower-casing word-end BPE, readable
    on every executor. Special tokens are neither added nor skipped; decoding
    joins the tokens by spaces, as that tokenizer does. Null and empty texts
    have no tokens.
    """
    words = frequent_words(docs, lexicon_words)
    merged = tokenizer(path).encode_batch(words, add_special_tokens=False)
    compiled = compile_lexicon({w: e.ids for w, e in zip(words, merged)})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path, compiled)
        for ids, texts in slices(batches):
            shown = list(encoder.encode(texts))
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array([s.count(" ") + 1 if s else 0 for s, _ in shown], pa.int64()),
                pa.array([s for s, _ in shown], pa.string()), pa.array([d for _, d in shown], pa.string())],
                ["doc_id", "n_tokens", "ids", "decoded"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id bigint, n_tokens bigint, ids string, decoded string")


def encoding_digest(docs: DataFrame, path: str) -> DataFrame:
    """Token counts with SHA-256 digests of the ids and of the decoded text."""
    return encode_documents(docs, path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
