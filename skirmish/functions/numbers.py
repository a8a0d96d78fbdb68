"""Parsing numbers typed into sheets.

A sheet number is text that, after trimming white space, is an optional minus
sign, one or more digits and optionally a dot and more digits: ``12``,
``-3``, ``12.0`` and ``12.7`` are numbers, ``#7``, ``n/a``, ``1e3`` and the
empty text are not. Its value is truncated toward zero (``12.7`` gives 12,
``-0.5`` gives 0) and must fit the target integer type, otherwise it does not
parse. Everything stays a JVM expression: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^\s*(-?[0-9]+)(?:\.[0-9]+)?\s*$"
_EDGE_SPACE = r"^\s+|\s+$"


def trim_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def parse_number(text: Column, type_name: str = "bigint") -> Column:
    """The truncated integer value of a sheet number, or null if it fails.

    The digits before the dot are cast with ``try_cast``, so a value that does
    not fit ``type_name`` is null rather than an error, and so is the empty
    text that stands for no match.
    """
    whole = F.regexp_extract(text, NUMBER_PATTERN, 1)
    return whole.try_cast(type_name)
