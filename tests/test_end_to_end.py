"""A whole made-up encounter written as tables and run through the jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from skirmish import jobs
from skirmish.schemas import TABLES

T0 = dt.datetime(2026, 3, 1, 12, 0)


def _at(seconds: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def folder(spark):
    """Encounter 5: Ana (30 hp) stored; two Wolves spawned at 10 hp; damage and withdrawals.

    All rows are made up for the test. Request ids rise with time.
    """
    root = tempfile.mkdtemp(prefix="encounter-")
    rows = {
        "pool_rows": [(5, "character", T0 - dt.timedelta(days=1), 1, "1", "Ana", "12", "30")],
        "snapshot_rows": [],
        "spawn_requests": [(100, 5, _at(100), _at(100), "Wolf", 13, 10, 2, "s1")],
        "enrol_requests": [(110, 5, _at(110), _at(110), "character", 1, 18, "s1"),
                           (111, 5, _at(111), _at(111), "creature", 2, 12, "s1"),
                           (112, 5, _at(112), _at(112), "creature", 3, 12, "s1")],
        "hp_changes": [(120, 5, _at(120), _at(120), "character", 1, -27, "s2"),
                       (121, 5, _at(121), _at(121), "creature", 2, -6, "s2"),
                       (122, 5, _at(122), _at(122), "creature", 3, -6, "s2"),
                       (123, 5, _at(123), _at(123), "creature", 3, -6, "s2"),
                       (123, 5, _at(123), _at(123), "creature", 3, -6, "s2")],  # a copy
        "withdraw_requests": [(130, 5, _at(130), _at(130), "creature", 2, "s1"),
                              (131, 5, _at(131), _at(131), "creature", 3, "s1")],
        "delete_requests": [(140, 5, _at(140), _at(140), 3, "s1")],
        "turn_advances": [(150 + i, 5, _at(150 + i), _at(150 + i), "s3") for i in range(3)],
        "control_requests": [],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, TABLES[name]).coalesce(1).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    return root


def test_withdrawal_restores_every_spawned_baseline(spark, folder):
    got = sorted((r["entity_id"], r["hitpoints_before"], r["hitpoints_after"], r["emptied"])
                 for r in jobs.withdraw(spark, folder).collect())
    assert got == [(2, 4, 10, False), (3, 0, 10, False)]


def test_final_state(spark, folder):
    board = [(r["pos"], r["kind"], r["entity_id"], r["hitpoints"], r["status"])
             for r in jobs.encounter_board(spark, folder).collect()]
    assert board == [(1, "character", 1, 3, "alive")]
    available = sorted((r["kind"], r["entity_id"], r["hitpoints"])
                       for r in jobs.available_roster(spark, folder).collect())
    assert available == [("creature", 2, 10)]
    deleted = [(r["entity_id"], r["request_id"]) for r in jobs.delete_creatures(spark, folder).collect()]
    assert deleted == [(3, 140)]
    turns = sorted((r["turn_no"], r["round_no"], r["entity_id"])
                   for r in jobs.attribute_turns(spark, folder).collect())
    assert turns == [(1, 1, 1), (2, 2, 1), (3, 3, 1)]
    assert [r["next_id"] for r in jobs.next_entity_id(spark, folder).collect()] == [3]
    knocked = [r["request_id"] for r in jobs.knockouts(spark, folder).collect()]
    assert knocked == [123]
