"""Sketch-based jobs within their stated error, and turn summaries."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pyarrow as pa

import brute
from compare import duckdb_over, rows_of
from skirmish import jobs
from skirmish.reference_sql import reference_sql

LOGS = ["enrol_requests", "withdraw_requests", "spawn_requests", "delete_requests", "hp_changes",
        "turn_advances", "control_requests"]


def test_distinct_sessions_within_two_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    con = duckdb_over(data_dir)
    union = " UNION ALL ".join(f"SELECT ts, session_id FROM {t}" for t in LOGS)
    exact = dict(con.sql(f"SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS d, "
                         f"count(DISTINCT session_id) FROM ({union}) WHERE session_id IS NOT NULL "
                         f"GROUP BY 1").fetchall())
    got = {r["utc_day"]: r["sessions"] for r in jobs.approx_distinct_sessions(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.02 * n, (day, got[day], n)


def test_damage_quantiles_within_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    con = duckdb_over(data_dir)
    groups = defaultdict(list)
    for kind, day, damage in con.sql(
            "SELECT kind, CAST(ts AT TIME ZONE 'UTC' AS DATE), -delta FROM "
            "(SELECT DISTINCT ON (request_id) * FROM hp_changes WHERE delta < 0)").fetchall():
        groups[(kind, day)].append(damage)
    got = {(r["kind"], r["utc_day"]): r for r in jobs.approx_damage_quantiles(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row["n"] == n
        slack = math.ceil(0.01 * n)
        for q, value in ((0.5, row["p50"]), (0.95, row["p95"])):
            target = math.ceil(q * n)
            allowed = {values[r - 1] for r in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert value in allowed, (key, q, value)


def test_turn_summaries_match_simulation(spark, small_dir):
    con = duckdb_over(small_dir)
    stays = con.sql(reference_sql()["membership_log"]).to_arrow_table().to_pylist()
    advances = con.sql("SELECT * FROM turn_advances").to_arrow_table().to_pylist()
    turns = brute.attribute_turns(stays, advances)
    by_encounter = defaultdict(list)
    for rid, enc, ts, turn_no, rnd, kind, eid in turns:
        by_encounter[enc].append((turn_no, rnd, kind, eid, ts))
    expected_rounds = []
    durations = defaultdict(list)
    counts = defaultdict(int)
    for enc, rows in by_encounter.items():
        rows.sort()
        expected_rounds.append({"encounter_id": enc, "turns": len(rows),
                                "max_round": max(r[1] for r in rows), "last_round": rows[-1][1],
                                "actors": len({(r[2], r[3]) for r in rows})})
        for this, nxt in zip(rows, rows[1:] + [None]):
            key = (enc, this[2], this[3])
            counts[key] += 1
            if nxt is not None:
                durations[key].append((nxt[4] - this[4]).total_seconds())
    got = rows_of(jobs.rounds_per_encounter(spark, small_dir).toArrow())
    assert got == rows_of(pa.Table.from_pylist(expected_rounds))
    expected_durations = [{"encounter_id": k[0], "kind": k[1], "entity_id": k[2], "turns": c,
                           "timed_turns": len(durations[k]),
                           "avg_seconds": sum(durations[k]) / len(durations[k]) if durations[k] else None,
                           "max_seconds": max(durations[k]) if durations[k] else None}
                          for k, c in counts.items()]
    def coarse(rows):
        # Means summed in a different order differ in the last digits.
        return [tuple(round(v, 3) if isinstance(v, float) else v for v in r) for r in rows]
    got = rows_of(jobs.turn_durations(spark, small_dir).toArrow())
    assert coarse(got) == coarse(rows_of(pa.Table.from_pylist(expected_durations)))
