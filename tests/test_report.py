"""The participant report and the audit of saved lists against step-by-step versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from skirmish import jobs
from skirmish.sources import snapshots as sn


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, jobs._model(spark, data_dir)


def who(r) -> tuple:
    return r["encounter_id"], r["kind"], r["entity_id"]


def listed(df) -> list[dict]:
    return df.toArrow().to_pylist()


def test_participant_report(spark, case):
    data_dir, m = case
    events = defaultdict(list)
    totals = defaultdict(Counter)
    for s in listed(m.stays):
        totals[who(s)]["stays"] += 1
        events[s["encounter_id"]].append((s["enrol_request_id"], "step", 1))
        if s["withdraw_request_id"] is not None:
            events[s["encounter_id"]].append((s["withdraw_request_id"], "step", -1))
    for a in listed(m.attributed):
        events[a["encounter_id"]].append((a["request_id"], "turn", who(a)))
    for h in listed(m.history):
        events[h["encounter_id"]].append((h["request_id"], "change", h))
    for happened in events.values():
        members, actor = 0, None
        for _, what, value in sorted(happened, key=lambda e: e[0]):
            if what == "step":
                members += value
                actor = actor if members else None
            elif what == "turn":
                actor = value
                totals[actor]["turns"] += 1
            else:
                found = (max(0, value["previous"] - value["hitpoints"]), max(0, value["delta"]),
                         int(value["previous"] > 0 and value["hitpoints"] == 0))
                for i, amount in enumerate(found):
                    totals[who(value)]["own", i] += amount
                    if actor:
                        totals[actor]["turn", i] += amount
    expected = {k: (t["turns"], *[t["turn", i] for i in range(3)], *[t["own", i] for i in range(3)])
                for k, t in totals.items()}
    got = {who(r): tuple(r.values())[3:] for r in listed(jobs.participant_report(spark, data_dir))}
    assert got == expected


def test_audit_of_saved_lists(spark, case):
    data_dir, m = case
    by_encounter, changes = defaultdict(list), defaultdict(list)
    for s in listed(m.stays):
        by_encounter[s["encounter_id"]].append(s)
    for h in listed(m.history):
        changes[(*who(h), h["enrol_request_id"])].append(h)
    start = {who(b): b["hitpoints"] for b in listed(m.baseline)}
    saved = {(r["encounter_id"], r["saved_at"]): {} for r in listed(m.inputs.snapshot_rows)}
    for r in listed(sn.restore_snapshots(m.inputs.snapshot_rows, newest_only=False)):
        saved[r["encounter_id"], r["saved_at"]][who(r)] = (r["initiative"], r["hitpoints"])
    expected = {}
    for (encounter, at), rows in saved.items():
        there = {}
        for s in sorted(by_encounter[encounter], key=lambda s: s["enrol_request_id"]):
            if s["enrol_ts"] <= at and (s["withdraw_ts"] is None or s["withdraw_ts"] > at):
                until = [h for h in changes[(*who(s), s["enrol_request_id"])] if h["ts"] <= at]
                last = max(until, key=lambda h: h["request_id"])["hitpoints"] if until else start[who(s)]
                there[who(s)] = (s["initiative"], last)
        common = rows.keys() & there.keys()
        expected[encounter, at] = (len(rows), len(there), len(there) - len(common), len(rows) - len(common),
                                   *[sum(rows[k][i] != there[k][i] for k in common) for i in (0, 1)])
    got = {tuple(r.values())[:2]: tuple(r.values())[2:] for r in listed(jobs.audit_snapshots(spark, data_dir))}
    assert got == expected
