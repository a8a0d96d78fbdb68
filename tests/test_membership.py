"""Membership replay on hand-built requests: every reject reason and stays."""

from __future__ import annotations

import datetime as dt

from skirmish.operators import membership as mb
from skirmish.plans.model import EncounterModel
from skirmish.schemas import DELETE_REQUESTS, ENROL_REQUESTS, WITHDRAW_REQUESTS

T0 = dt.datetime(2026, 1, 1)
KNOWN = ("encounter_id long, kind string, entity_id long, name string, armor_class int, "
         "hitpoints long, spawn_request_id long")


def _replay(spark, enrol, withdraw, delete):
    # Made-up encounter 1: character 1 and creature 2 are stored, creature 3 is spawned
    # by request 50.
    known = spark.createDataFrame([(1, "character", 1, "Ana", 12, 30, None),
                                   (1, "creature", 2, "Rat", 10, 5, None),
                                   (1, "creature", 3, "Bat", 10, 4, 50)], KNOWN)
    e = spark.createDataFrame([(rid, 1, T0, T0, kind, eid, init, None)
                               for rid, kind, eid, init in enrol], ENROL_REQUESTS)
    w = spark.createDataFrame([(rid, 1, T0, T0, kind, eid, None)
                               for rid, kind, eid in withdraw], WITHDRAW_REQUESTS)
    d = spark.createDataFrame([(rid, 1, T0, T0, eid, None) for rid, eid in delete],
                              DELETE_REQUESTS)
    replayed = mb.replay_membership(known, e, w, d)
    reasons = {(r["op"], r["request_id"]): r["reason"] for r in replayed.collect()}
    stays = sorted((r["kind"], r["entity_id"], r["enrol_request_id"], r["withdraw_request_id"])
                   for r in mb.membership_log(replayed).collect())
    return reasons, stays


def test_reject_reasons_and_stays(spark):
    reasons, stays = _replay(
        spark,
        enrol=[(10, "character", 1, 20), (11, "character", 1, 15),   # second: already active
               (12, "character", None, 20), (13, "creature", 2, 0),  # invalid, invalid
               (14, "creature", 9, 10),                              # unknown entity
               (40, "creature", 3, 10),                              # before its spawn
               (60, "creature", 3, 10),                              # opens a stay
               (80, "creature", 2, 10),                              # creature 2 deleted
               (90, "character", 1, 12), (90, "character", 1, 12)],  # a re-delivered copy
        withdraw=[(20, "character", 1), (21, "character", 1),        # second: not active
                  (22, "creature", 2)],                              # never active
        delete=[(61, 3), (70, 2), (71, 2), (72, 1), (73, 7)],
    )
    assert reasons == {
        ("enrol", 10): None, ("enrol", 11): "already_active", ("enrol", 12): "invalid",
        ("enrol", 13): "invalid", ("enrol", 14): "unknown_entity",
        ("enrol", 40): "not_yet_spawned", ("enrol", 60): None, ("enrol", 80): "deleted",
        ("enrol", 90): None,
        ("withdraw", 20): None, ("withdraw", 21): "not_active", ("withdraw", 22): "not_active",
        ("delete", 61): "active", ("delete", 70): None, ("delete", 71): "deleted",
        # Deletions name creatures only; there is no creature 1 or 7.
        ("delete", 72): "unknown_entity", ("delete", 73): "unknown_entity",
    }
    assert stays == [("character", 1, 10, 20), ("character", 1, 90, None),
                     ("creature", 3, 60, None)]


def test_logs_and_sheets_are_read_once(spark, small_dir, monkeypatch):
    """The replay and the known entities have several branches, which read written tables."""
    plans, write = [], mb.materialize

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    def written(df, name):
        plans.append(plan(df))
        return write(df, name)

    monkeypatch.setattr(mb, "materialize", written)
    m = EncounterModel(spark, small_dir)
    i = m.inputs
    plans.append(plan(mb.replay_membership(m.known, i.enrol_requests, i.withdraw_requests, i.delete_requests)))
    assert "".join(plans).count("withdraw_requests.parquet") == 1
    assert "Window" not in plan(m.roster)
