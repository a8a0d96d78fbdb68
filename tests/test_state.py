"""Play that resumes from a saved state goes on as if it had never stopped."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from compare import spark_rows
from skirmish import jobs
from skirmish.plans.model import EncounterModel
from skirmish.plans.state import first_state, resume, state_of, state_store
from skirmish.schemas import KEY
from skirmish.session import materialize, scratch_path
from skirmish.sources.tables import Inputs
from skirmish.streaming.snapshot import LOGS


def listed(df) -> list[dict]:
    return df.toArrow().to_pylist()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_turns_after_a_restart(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    m = jobs._model(spark, data_dir)
    closing: dict[int, int] = {}
    for r in listed(m.inputs.restarts):
        closing[r["encounter_id"]] = min(r["request_id"], closing.get(r["encounter_id"], r["request_id"]))
    baseline = {tuple(r[c] for c in KEY): r["hitpoints"] for r in listed(m.baseline)}
    values = defaultdict(list)
    for s in listed(m.stays):
        key = tuple(s[c] for c in KEY)
        values[key].append((s["enrol_request_id"], baseline[key]))
    for h in listed(m.history):
        values[tuple(h[c] for c in KEY)].append((h["request_id"], h["hitpoints"]))
    expected = set()
    for t in listed(m.attributed):
        if t["request_id"] > closing.get(t["encounter_id"], 2**63):
            hitpoints = max(v for v in values[tuple(t[c] for c in KEY)] if v[0] < t["request_id"])[1]
            expected.add((t["request_id"], t["encounter_id"], t["turn_no"], t["round_no"], t["kind"], t["entity_id"],
                          hitpoints))
    got = jobs.resume_play(spark, data_dir)
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == expected and len(rows) == len(expected) > 0


@pytest.mark.parametrize("folder", ["odd"])
def test_three_sittings_equal_one(spark, data_root, folder):
    """Boards, cursors and ids for new creatures, with the log cut at two request ids."""
    data_dir = f"{data_root}/{folder}"
    whole = EncounterModel(spark, data_dir)
    cuts = whole.inputs.hp_changes.approxQuantile("request_id", [0.3, 0.6], 0.01)
    edges = [0, *(int(c) for c in cuts), 2**62]
    state = first_state(whole.roster)
    for low, high in zip(edges, edges[1:]):
        logs = {name: whole.inputs.table(name).where(f"request_id >= {low} and request_id < {high}") for name in LOGS}
        m = resume(spark, state, logs)
        state = materialize(state_of(m), "state")
    assert spark_rows(m.board) == spark_rows(whole.board)
    assert spark_rows(m.exported) == spark_rows(whole.exported)
    assert spark_rows(state) == spark_rows(state_of(whole))


def test_no_requests_and_no_rosters(spark, odd_dir):
    empty = {name: Inputs(spark, odd_dir).table(name).limit(0) for name in [*LOGS, "pool_rows"]}
    nothing = EncounterModel(spark, odd_dir, inputs=Inputs(spark, odd_dir, empty))
    assert state_of(nothing).count() == 0
    roster = EncounterModel(spark, odd_dir).roster
    idle = resume(spark, first_state(roster), {})
    assert spark_rows(state_of(idle)) == spark_rows(first_state(roster))


def test_reset_clears_participants_and_rounds(spark, odd_dir):
    path = scratch_path(spark, "states")
    reset = {r.encounter_id for r in jobs.reset_encounters(spark, odd_dir, states_path=path).collect()}
    rows = listed(state_store(spark, path).read())
    assert reset and all(r["op"] is None for r in rows if r["encounter_id"] in reset)
    assert {r["op"] for r in rows if r["encounter_id"] not in reset} == {None, "enrol", "delete", "cursor"}


def test_first_start_without_saved_lists(spark, odd_dir):
    """Absent saved lists count as empty; an absent request log is an error."""
    folder = scratch_path(spark, "no_saves")
    for name in ("pool_rows", "control_requests"):
        Inputs(spark, odd_dir).table(name).write.parquet(f"{folder}/{name}.parquet")
    assert jobs.restore_snapshots(spark, folder).count() == jobs.write_snapshot(spark, folder).count() == 0
    with pytest.raises(AnalysisException):
        jobs.late_arrivals(spark, folder)


def test_refused_rows_are_set_aside(spark, odd_dir):
    root = scratch_path(spark, "refused")
    rosters = jobs.load_rosters(spark, odd_dir, root)
    assert spark_rows(rosters.where("kind = 'creature'")) == spark_rows(
        spark.read.parquet(f"{root}/rosters/kind=creature").withColumn("kind", F.lit("creature")).select(*rosters.columns))
    assert spark_rows(spark.read.parquet(f"{root}/rejects")) == spark_rows(jobs.roster_rejects(spark, odd_dir))
    checked = jobs.validate_requests(spark, odd_dir, f"{root}/requests")
    assert spark_rows(spark.read.parquet(f"{root}/requests")) == spark_rows(checked.where("reason is not null"))
