"""Past boards and battle timelines against walks over every request."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as some

from skirmish import jobs
from skirmish.plans.hp_index import HitpointIndex
from skirmish.schemas import KEY
from skirmish.session import scratch_path


def listed(df) -> list[dict]:
    return df.toArrow().to_pylist()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_battle_timeline(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    m = jobs._model(spark, data_dir)
    baseline = {tuple(r[c] for c in KEY): r["hitpoints"] for r in listed(m.baseline)}
    events = defaultdict(list)
    for s in listed(m.stays):
        key = tuple(s[c] for c in KEY)
        events[key[0]].append((s["enrol_request_id"], key[1:], baseline[key]))
        if s["withdraw_request_id"] is not None:
            events[key[0]].append((s["withdraw_request_id"], key[1:], None))
    for h in listed(m.history):
        events[h["encounter_id"]].append((h["request_id"], (h["kind"], h["entity_id"]), h["hitpoints"]))
    for t in listed(m.attributed):
        events[t["encounter_id"]].append((t["request_id"], None, (t["turn_no"], t["round_no"])))
    expected = set()
    for encounter, happened in events.items():
        now: dict = {}
        for rid, who, value in sorted(happened, key=lambda e: e[0]):
            if who is None:
                row = [rid, encounter, *value]
                sides = [[v for (kind, _), v in now.items() if v is not None and kind == k]
                         for k in ("character", "creature")]
                for side in sides:
                    row += [sum(v > 0 for v in side), sum(v <= 0 for v in side)]
                expected.add((*row, *(sum(v for v in side if v > 0) for side in sides)))
            else:
                now[who] = value
    got = [tuple(r) for r in jobs.battle_timeline(spark, data_dir).collect()]
    assert set(got) == expected and len(got) == len(expected) > 0


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(some.lists(some.tuples(some.integers(0, 200), some.integers(-30, 20)), max_size=60), some.integers(-5, 25),
       some.sampled_from([2, 5, 40]))
def test_index_answers_like_a_walk(spark, changes, start, chunk_bits):
    """Made-up changes of one stay, asked about at every request id."""
    deltas = {2 * rid + 2: delta for rid, delta in changes}
    stay = {"encounter_id": 1, "kind": "creature", "entity_id": 2, "enrol_request_id": 0}
    stays = spark.createDataFrame([(*stay.values(), None)], "encounter_id long, kind string, entity_id long, "
                                  "enrol_request_id long, withdraw_request_id long")
    logged = spark.createDataFrame([(1, "creature", 2, rid, None, d) for rid, d in deltas.items()] * 2,
                                   "encounter_id long, kind string, entity_id long, request_id long, ts timestamp, "
                                   "delta long")
    index = HitpointIndex(spark, scratch_path(spark, "hp_index"), chunk_bits=chunk_bits)
    index.write(stays, logged)
    values, order = [start], sorted(deltas)
    for rid in order:
        after = values[-1] + deltas[rid]
        values.append(max(0, after) if deltas[rid] < 0 else after)
    asked = spark.range(1, 405).selectExpr("id as request_id", f"{start}L as start_hitpoints").crossJoin(
        stays.drop("withdraw_request_id"))
    got = index.at(asked.union(asked.limit(1))).collect()
    assert len(got) == 405
    assert {r.request_id: r.hitpoints for r in got} == {i: values[bisect_left(order, i)] for i in range(1, 405)}
