"""Whole-encounter replay (loads, saves, resets, restarts) against a per-request simulation."""

from __future__ import annotations

import datetime as dt

import pytest

import brute
from compare import _value
from skirmish import jobs
from skirmish.operators.replay import fold_encounter
from skirmish.schemas import REQUEST_LOGS
from skirmish.sources import rosters as rs
from skirmish.sources import snapshots as sn
from skirmish.sources.tables import Inputs


def comparable(rows) -> list[tuple]:
    return sorted((tuple(map(_value, r)) for r in rows), key=repr)


def simulated(spark, data_dir, names):
    i = Inputs(spark, data_dir)
    tables = [rs.load_rosters(i.pool_rows), i.snapshot_rows,
              sn.restore_snapshots(i.snapshot_rows, newest_only=False)]
    logs = {name: i.table(name).toArrow().to_pylist() for name in names}
    return brute.replay(*[t.toArrow().to_pylist() for t in tables], logs)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_replay_matches_simulation(spark, request, which):
    data_dir = request.getfixturevalue(which)
    final, _, stored, _ = simulated(spark, data_dir, REQUEST_LOGS)
    for job, expected in (jobs.replay_encounters, final), (jobs.save_rosters_on_request, stored):
        got = job(spark, data_dir).toArrow().to_pylist()
        assert comparable(tuple(r.values()) for r in got) == comparable(expected)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_control_outcomes_and_restart_losses_match_simulation(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, outcomes, _, costs = simulated(spark, data_dir, [*REQUEST_LOGS, "restarts"])
    assert any(lost for _, _, _, _, lost, *_ in costs)
    for job, expected in (jobs.control_outcomes, outcomes), (jobs.restart_losses, costs):
        got = job(spark, data_dir).toArrow().to_pylist()
        assert comparable(tuple(r.values()) for r in got) == comparable(expected)


def at(minute: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1, 12, minute)


def request(number: int, state: str, **more) -> dict:
    """A made-up request ``number``, made in minute ``number``."""
    return {"row_type": "request", "request_id": number, "ts": at(number), "state": state, "invalid": False,
            "kind": None, "entity_id": None, "op": None, **more}


def test_a_loaded_participant_keeps_its_saved_name_and_armor():
    # Made up: Ana was saved under another name and armor, wounded; Rat is on no roster.
    ana, rat = {"kind": "character", "entity_id": 1}, {"kind": "creature", "entity_id": 7}
    rows = [{"row_type": "roster", **ana, "name": "Ana", "armor_class": 12, "hitpoints": 30},
            {"row_type": "save", "ts": at(0), "kind": None},
            {"row_type": "save", "ts": at(0), **ana, "name": "Ana the Old", "armor_class": 15, "hitpoints": 4,
             "initiative": 9, "order_no": 1, "is_current": False},
            {"row_type": "save", "ts": at(0), **rat, "name": "Rat", "armor_class": 8, "hitpoints": 2,
             "initiative": 5, "order_no": 2, "is_current": True},
            request(1, "control", op="load"), request(2, "control", op="save"), request(3, "withdraw", **rat),
            request(4, "withdraw", **ana), request(5, "control", op="save"), request(6, "enrol", **ana, initiative=3),
            request(7, "control", op="reset"), request(8, "control", op="save"), request(9, "control", op="load")]
    out = list(fold_encounter(rows))
    outcomes = [(r["op"], r["applied"], r["available"], r["active"]) for r in out if r["row_type"] == "control"]
    assert outcomes == [("load", True, 0, 2), ("save", False, 0, 2), ("save", True, 2, 0), ("reset", True, 2, 0),
                        ("save", True, 2, 0), ("load", True, 2, 0)]
    stored = {(r["request_id"], r["name"], r["armor_class"], r["hitpoints"]) for r in out if r["row_type"] == "stored"}
    assert stored == {(5, "Ana the Old", 15, 30), (5, "Rat", 8, 2), (8, "Ana the Old", 15, 30), (8, "Rat", 8, 2)}
    assert [(r["open_rid"], r["close_rid"]) for r in out if r["row_type"] == "stay"] == [(1, 4), (1, 3), (6, 7)]
    assert [r["round_no"] for r in out if r.get("state") == "cursor"] == [1]
    assert not [r for r in out if r.get("state") == "saved"]
