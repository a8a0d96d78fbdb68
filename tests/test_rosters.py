"""Rosters and spawning on hand-made sheets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skirmish.operators import rosters as ro
from skirmish.operators import spawning as sp
from skirmish.schemas import POOL_ROWS, SPAWN_REQUESTS
from skirmish.sources import rosters as rs

T0 = dt.datetime(2026, 1, 1)


def _pool(spark, rows):
    full = [(1, kind, T0, i + 1, id_, name, ac, hp) for i, (kind, id_, name, ac, hp) in enumerate(rows)]
    return spark.createDataFrame(full, POOL_ROWS)


def test_rejects_and_collapsed_repeats(spark):
    # Made-up sheet rows, dirty on purpose.
    pool = _pool(spark, [
        ("character", "1", "Rat", "12", "20"),
        ("character", "1", "Rat", "12", "20"),      # exact repeat collapses
        ("character", "2", "Bat", "12", "20"),
        ("character", "2", "Bat", "13", "20"),      # conflicting key: both refused
        ("character", "#7", "Cat", "12", "20"),
        ("character", "3", "Dog", "n/a", "20"),
        ("character", "4", "Elk", "10", ""),
        ("character", "5", None, "10", "-4"),       # negative hit points load
    ])
    roster = {r["entity_id"]: r for r in rs.load_rosters(pool).collect()}
    assert sorted(roster) == [1, 5]
    assert roster[1]["sheet_row"] == 1 and roster[5]["hitpoints"] == -4 and roster[5]["name"] is None
    rejects = sorted((r["sheet_row"], r["reason"]) for r in rs.roster_rejects(pool).collect())
    assert rejects == [(3, "duplicate_key"), (4, "duplicate_key"), (5, "bad_id"),
                       (6, "bad_armor"), (7, "bad_hitpoints")]


def _spawn(spark, rows):
    full = [(rid, 1, T0, T0, name, ac, hp, amount, None) for rid, name, ac, hp, amount in rows]
    return spark.createDataFrame(full, SPAWN_REQUESTS)


def test_spawn_ids_follow_the_roster(spark):
    pool = _pool(spark, [("character", str(i), f"Hero {i}", "12", "30") for i in range(1, 8)]
                 + [("creature", "9", "Wolf", "12", "11")])
    roster = rs.load_rosters(pool)
    spawns = _spawn(spark, [(100, "Rat", 12, 5, 3), (101, None, None, None, None),
                            (102, "Bad", 31, 5, 1), (103, "Rat", 12, 5, 0)])
    got = sorted((r["entity_id"], r["name"], r["armor_class"], r["hitpoints"])
                 for r in sp.spawn_creatures(roster, spawns).collect())
    assert got == [(10, "Rat 1", 12, 5), (11, "Rat 2", 12, 5), (12, "Rat 3", 12, 5),
                   (13, "", 10, 10)]


def test_spawn_into_empty_encounter(spark):
    schema = rs.load_rosters(_pool(spark, [("character", "1", "x", "1", "1")])).schema
    roster = spark.createDataFrame([], schema)
    got = sp.spawn_creatures(roster, _spawn(spark, [(5, "Wolf", 12, 7, 1)])).collect()
    assert [(r["entity_id"], r["name"]) for r in got] == [(1, "Wolf")]


def test_sort_by_name_and_filter(spark):
    avail = spark.createDataFrame(
        [(1, "creature", 1, "rat 2"), (1, "creature", 2, "Rat 10"), (1, "creature", 3, "bat"),
         (1, "creature", 4, None)], "encounter_id long, kind string, entity_id long, name string")
    ranks = {r["entity_id"]: r["rank_no"] for r in ro.sort_by_name(avail).collect()}
    assert [k for k, _ in sorted(ranks.items(), key=lambda kv: kv[1])] == [4, 3, 2, 1]
    names = spark.createDataFrame([("Rat",), ("rat",), ("Rat",), ("Rat ",)], "name string")
    assert ro.filter_by_name(names, "Rat").count() == 2
    assert ro.filter_by_name(names, None).count() == 4
    assert names.where(F.col("name").isNull()).count() == 0
