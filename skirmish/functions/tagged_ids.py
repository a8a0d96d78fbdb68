"""The tagged id of saved participant sheets.

A saved sheet holds one id column for both kinds: a character as ``7`` and a
creature as ``7C``. Reading trims white space, treats a final ``C`` or ``c``
as the creature tag and parses the rest as a sheet number that must be at
least 1. Writing appends ``C`` for creatures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import CHARACTER, CREATURE
from .numbers import parse_number, trim_space


def tagged_kind_and_id(tagged: Column) -> tuple[Column, Column]:
    """``(kind, entity_id)`` of a tagged id; both null when it fails to parse."""
    trimmed = trim_space(tagged)
    is_creature = trimmed.endswith("C") | trimmed.endswith("c")
    body = F.when(is_creature, trimmed.substr(F.lit(1), F.length(trimmed) - 1)).otherwise(trimmed)
    number = parse_number(body, "bigint")
    ok = number.isNotNull() & (number >= 1)
    kind = F.when(ok, F.when(is_creature, F.lit(CREATURE)).otherwise(F.lit(CHARACTER)))
    entity_id = F.when(ok, number)
    return kind, entity_id


def tagged_id(kind: Column, entity_id: Column) -> Column:
    """Format ``(kind, entity_id)`` as a tagged id: ``8C`` or ``3``."""
    return F.concat(entity_id.cast("string"),
                    F.when(kind == F.lit(CREATURE), F.lit("C")).otherwise(F.lit("")))
