"""Looking words up once per worker instead of tokenizing them again and again."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from types import ModuleType
from typing import Any

import pyarrow as pa

#: A worker forgets its words when it holds so many; results do not depend on it.
CACHED_WORDS = 400_000
SLICE_BYTES = 1_000_000
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A text with any other character is left to the tokenizer as a whole.
UNUSUAL = f"[^\\t\\n\\r\\x20-\\x7e¡¿{LATIN}]"


def per_worker(make: Callable[[str], Any], path: str) -> Any:
    """``make(path)``, built once by each Python worker and kept for its later tasks.

    A module of its own holds the objects, because this package's functions
    are sent by value, each time with fresh globals, to workers that need not
    have the package.
    """
    kept = sys.modules.setdefault("skirmish_worker_objects", ModuleType("skirmish_worker_objects")).__dict__
    key = f"{make.__qualname__} {path}"
    if key not in kept:
        kept[key] = make(path)
    return kept[key]


class WordCache(dict):
    """Values by word; ``fill(words)`` gives the values of a list of new words."""

    def __init__(self, fill: Callable[[list[str]], Iterable[Any]]):
        super().__init__()
        self.fill = fill

    def learn(self, texts: list[list[str]]) -> None:
        """Make sure that every word of the split texts has a value."""
        if len(self) > CACHED_WORDS:
            self.clear()
        new = list(set().union(*texts).difference(self))
        if new:
            self.update(zip(new, self.fill(new)))


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts in runs of about a megabyte of text, so that split words fit in memory."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids.append(doc_id.as_py())
            texts.append(text.as_py())
            size += len(texts[-1])
            if size > SLICE_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts
