"""Plan checks: every batch job stays distributed and JVM-side.

No Cartesian product or nested-loop join, no window without a partition key
(which would pull a whole table into one task), and Python only in the jobs
that need it.
"""

from __future__ import annotations

import re

import pytest

from skirmish import jobs

BATCH_JOBS = [
    "load_rosters", "roster_rejects", "restore_snapshots", "snapshot_rejects",
    "import_tagged_table", "ingest_requests", "validate_requests", "spawn_creatures",
    "latest_baseline", "membership_log", "membership_rejects", "hp_history", "final_hitpoints",
    "turn_order", "encounter_board", "attribute_turns", "assign_turns", "turn_lookahead",
    "participant_at", "advance_turn", "order_changed", "rounds_per_encounter", "turn_durations",
    "export_tagged_table", "apply_hp_deltas", "resume_from_snapshot", "damage_summary",
    "knockouts", "revivals", "encounter_outcomes", "enroll", "withdraw", "delete_creatures",
    "available_roster", "union_entities", "sort_by_id", "sort_by_name", "encounter_size",
    "idle_encounters", "next_entity_id", "list_names", "filter_by_name", "lookup_entities",
    "roster_summary", "roster_name_collisions", "roster_drift", "encounter_activity",
    "session_activity", "hourly_activity", "late_arrivals", "top_encounters_daily",
    "approx_distinct_sessions", "approx_damage_quantiles", "restore_encounters",
    "replay_encounters", "control_outcomes", "participant_report", "audit_snapshots",
    "resume_play", "rewind_boards", "battle_timeline", "order_moves", "character_careers",
]
# Jobs whose work needs Python: a Unicode name key, and the turn fold.
PYTHON_ALLOWED = {"roster_name_collisions", "attribute_turns", "rounds_per_encounter",
                  "turn_durations", "export_tagged_table", "replay_encounters", "resume_play",
                  "character_careers"}


def _first_window_arguments(plan: str) -> list[str]:
    """First argument of every window specification: a partition key if there is one."""
    out = []
    for match in re.finditer(r"windowspecdefinition\(", plan):
        depth, i = 0, match.end()
        start = i
        while i < len(plan):
            ch = plan[i]
            if ch == "(":
                depth += 1
            elif ch == ")":
                if depth == 0:
                    break
                depth -= 1
            elif ch == "," and depth == 0:
                break
            i += 1
        out.append(plan[start:i].strip())
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_is_distributed(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    for first in _first_window_arguments(plan):
        assert not first.startswith("specifiedwindowframe"), first
        assert " ASC" not in first and " DESC" not in first, first
    uses_python = any(op in plan for op in ("ArrowEvalPython", "BatchEvalPython", "MapInArrow",
                                            "FlatMapGroupsInArrow", "FlatMapGroupsInPandas"))
    if name not in PYTHON_ALLOWED:
        assert not uses_python, name


def test_checker_sees_unpartitioned_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(5)
    bad = df.withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = df.withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("id")))
    assert any(" ASC" in a for a in _first_window_arguments(_plan(bad)))
    assert not any(" ASC" in a for a in _first_window_arguments(_plan(good)))
