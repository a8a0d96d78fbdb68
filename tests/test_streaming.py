"""Streams against batch: many micro-batches, arrival order, stop and restart."""

from __future__ import annotations

import os
import pickle
import shutil
import tempfile
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from skirmish import jobs
from skirmish.plans.model import EncounterModel
from skirmish.schemas import KEY, REQUEST_LOGS
from skirmish.streaming import hitpoints as sh
from skirmish.streaming import requests as sr
from skirmish.streaming import snapshot as st_snap
from skirmish.streaming import turns as st_turns

PARTS = 6


@pytest.fixture(scope="module")
def cut_logs(odd_dir):
    """Each log cut, in arrival order, into parts kept aside for delivery.

    The odd tables are not stored in arrival order, so rows are put in
    ``received_at`` order first, as a live log would deliver them.
    """
    root = tempfile.mkdtemp(prefix="stream-parts-")
    for name in REQUEST_LOGS:
        table = pq.read_table(os.path.join(odd_dir, f"{name}.parquet"))
        table = table.sort_by([("received_at", "ascending"), ("request_id", "ascending")])
        step = -(-table.num_rows // PARTS)
        os.makedirs(os.path.join(root, name))
        for i in range(PARTS):
            pq.write_table(table.slice(i * step, step),
                           os.path.join(root, name, f"part-{i:03d}.parquet"))
    return root


def _deliver(cut_root: str, live: str, parts: range) -> None:
    """Copy the given parts of every log into the live source folder.

    The file source takes files in modification-time order, so each part gets
    a modification time one minute after the one before, as if it had landed
    then.
    """
    for name in REQUEST_LOGS:
        os.makedirs(os.path.join(live, name), exist_ok=True)
        for i in parts:
            target = os.path.join(live, name, f"part-{i:03d}.parquet")
            shutil.copy(os.path.join(cut_root, name, f"part-{i:03d}.parquet"), target)
            landed = 1_700_000_000 + 60 * i
            os.utime(target, (landed, landed))


@pytest.fixture
def parts(cut_logs):
    """A live source folder and a function delivering the first or second half."""
    live = tempfile.mkdtemp(prefix="stream-live-")
    halves = {"first": range(0, PARTS // 2), "rest": range(PARTS // 2, PARTS)}
    return live, lambda half: _deliver(cut_logs, live, halves[half])


def _scratch():
    return tempfile.mkdtemp(prefix="stream-run-")


def _run_twice(start, parts):
    """Run on the first half, stop, deliver the rest and resume from the checkpoint."""
    live, deliver = parts
    for half in ("first", "rest"):
        deliver(half)
        query = start(live)
        query.awaitTermination()
        assert query.exception() is None


def test_ingest_survives_restart(spark, parts, odd_dir):
    run = _scratch()

    def start(source, **kw):
        return sr.start_ingest(spark, source, f"{run}/requests", f"{run}/checkpoint",
                               max_files_per_trigger=2)
    _run_twice(start, parts)
    got = spark_rows(sr.read_ingested(spark, f"{run}/requests"))
    assert got == spark_rows(jobs.ingest_requests(spark, odd_dir))
    # A rerun over the same input adds nothing.
    query = start(parts[0])
    query.awaitTermination()
    assert spark_rows(sr.read_ingested(spark, f"{run}/requests")) == got


def test_hourly_activity_counts_late_requests(spark, parts, odd_dir):
    run = _scratch()

    def start(source, **kw):
        return sr.start_hourly_activity(spark, source, f"{run}/hourly", f"{run}/checkpoint",
                                        max_files_per_trigger=2)
    _run_twice(start, parts)
    got = spark_rows(sr.read_hourly_activity(spark, f"{run}/hourly"))
    assert got == spark_rows(jobs.hourly_activity(spark, odd_dir))


def test_hitpoints_and_alerts_equal_batch(spark, parts, odd_dir):
    run = _scratch()
    m = EncounterModel(spark, odd_dir)

    def start(source, **kw):
        return sh.start_hitpoints(spark, source, m.stays, m.baseline, f"{run}/history",
                                  f"{run}/alerts", f"{run}/checkpoint", max_files_per_trigger=1)
    _run_twice(start, parts)
    final = sh.read_final_hitpoints(spark, f"{run}/history", m.participants, m.baseline)
    assert spark_rows(final) == spark_rows(jobs.final_hitpoints(spark, odd_dir))
    assert spark_rows(sh.read_alerts(spark, f"{run}/alerts")) == \
        spark_rows(jobs.knockouts(spark, odd_dir))
    groups = (spark.read.format("statestore").option("stateVarName", "group").load(f"{run}/checkpoint")
              .select("value.stays").collect())
    stored = {stay for group in groups for stay in pickle.loads(bytes(group.stays))}
    newest = m.inputs.hp_changes.agg({"ts": "max"}).first()[0]
    ended = {tuple(r) for r in m.stays.where(F.col("withdraw_ts") < newest - timedelta(days=2, hours=1)).select(
        *KEY, "enrol_request_id").collect()}
    touched = {tuple(r) for r in m.history.select(*KEY, "enrol_request_id").collect()}
    assert stored and touched & ended and not stored & ended
    shutil.rmtree(run)


def test_turns_equal_batch_attribution(spark, parts, odd_dir):
    run = _scratch()
    m = EncounterModel(spark, odd_dir)

    def start(source, **kw):
        return st_turns.start_turns(spark, source, m.known, f"{run}/turns", f"{run}/checkpoint",
                                    max_files_per_trigger=1)
    _run_twice(start, parts)
    assert spark_rows(st_turns.read_turns(spark, f"{run}/turns")) == \
        spark_rows(jobs.attribute_turns(spark, odd_dir))


def test_snapshot_store_after_stream_equals_checkpoint(spark, parts, odd_dir):
    """Saves start from the stored state: requests that it covers may be gone."""
    run = _scratch()
    live, deliver = parts
    for half in ("first", "rest"):
        deliver(half)
        query = st_snap.start_snapshot(spark, live, odd_dir, run, f"{run}/checkpoint",
                                       trigger={"availableNow": True}, max_files_per_trigger=2)
        query.awaitTermination()
        assert query.exception() is None
        saver = st_snap.SnapshotSaver(spark, odd_dir, run)
        covered = saver.states.versions()[-1]
        assert covered > 0
        for name in st_snap.LOGS:
            for batch in range(covered):
                shutil.rmtree(f"{run}/landing/{name}/batch_id={batch:012d}", ignore_errors=True)
        left = {name: log.agg({"ts": "min"}).first()[0] for name, log in saver.unsettled().items()}
        assert any(left.values())
    assert spark_rows(st_snap.read_snapshot_store(spark, run)) == \
        spark_rows(jobs.checkpoint_encounters(spark, odd_dir))


def test_failed_save_is_retried_next_tick(spark, parts, odd_dir, monkeypatch):
    run = _scratch()
    live, deliver = parts
    calls = {"n": 0}
    real_save = st_snap.SnapshotSaver.save

    def flaky(self, batch_id):
        calls["n"] += 1
        if calls["n"] == 1:
            raise OSError("store unavailable")
        return real_save(self, batch_id)

    monkeypatch.setattr(st_snap.SnapshotSaver, "save", flaky)
    deliver("first")
    deliver("rest")
    query = st_snap.start_snapshot(spark, live, odd_dir, run, f"{run}/checkpoint",
                                   trigger={"availableNow": True}, max_files_per_trigger=100, retry_seconds=0.1)
    query.awaitTermination()
    assert calls["n"] >= 2
    assert spark_rows(st_snap.read_snapshot_store(spark, run)) == \
        spark_rows(jobs.checkpoint_encounters(spark, odd_dir))
