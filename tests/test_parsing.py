"""Sheet numbers, tagged ids and name keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skirmish.functions.names import name_key_text
from skirmish.functions.numbers import parse_number
from skirmish.functions.tagged_ids import tagged_id, tagged_kind_and_id


@pytest.mark.parametrize("text, expected", [
    ("12", 12), (" 12 ", 12), ("12.0", 12), ("12.7", 12), ("-3", -3), ("-0.5", 0),
    ("#7", None), ("n/a", None), ("", None), (None, None), ("1e3", None), ("12.", None),
    ("99999999999999999999", None),
])
def test_parse_number(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_number(F.col("t"), "bigint").alias("v")).first()["v"] == expected


@pytest.mark.parametrize("text, kind, entity_id", [
    ("7", "character", 7), ("7C", "creature", 7), (" 7c", "creature", 7),
    ("7.0C", "creature", 7), ("07", "character", 7), ("C", None, None), ("", None, None),
    ("#3", None, None), (None, None, None), ("0", None, None), ("-2C", None, None),
])
def test_tagged_ids(spark, text, kind, entity_id):
    df = spark.createDataFrame([(text,)], "t string")
    k, i = tagged_kind_and_id(F.col("t"))
    row = df.select(k.alias("k"), i.alias("i")).first()
    assert (row["k"], row["i"]) == (kind, entity_id)


def test_tagged_ids_round_trip(spark):
    df = spark.createDataFrame([("creature", 8), ("character", 3)], "kind string, entity_id long")
    out = df.select(tagged_id(F.col("kind"), F.col("entity_id")).alias("id"))
    k, i = tagged_kind_and_id(F.col("id"))
    back = out.select(k.alias("kind"), i.alias("entity_id"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_name_key():
    # Composed and decomposed accents, case and spacing fold to one key.
    assert name_key_text("  Renée　 Dubois ") == name_key_text("renée dubois")
    assert name_key_text("Rat") != name_key_text("Rat 2")
    assert name_key_text("   ") == ""
