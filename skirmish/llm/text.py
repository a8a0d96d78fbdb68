"""Text expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_SPACE = r"[\x20\x09-\x0D]+"
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ASCII_UPPER, ASCII_UPPER.lower()))


def split_words(text: Column, breaks: str) -> Column:
    """The words between runs matching ``breaks``; null and empty texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), breaks), "")


def document_key(doc_id: Column, text: Column) -> Column:
    """Tells documents apart even where an id repeats; exact repeats share a key."""
    return F.xxhash64(doc_id, text)
