"""Versioned stores: new versions, newest-wins reads, idempotent merges."""

from __future__ import annotations

import os
import tempfile

from skirmish import jobs
from skirmish.sources import stores as st
from skirmish.sources.tables import read_table
from compare import spark_rows


def test_roster_store_round_trip(spark, small_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "rosters")
    store = st.roster_store(spark, path)
    assert store.read().count() == 0
    roster = jobs.load_rosters(spark, small_dir)
    first = spark_rows(st.write_rosters(store, roster))
    second = spark_rows(st.write_rosters(store, roster))
    assert first == second == spark_rows(roster)
    assert store.versions() == [1, 2]
    # Partitioned by kind: each kind sits in its own folder of the version.
    entries = [e for e in os.listdir(store._version_path(2)) if not e.startswith(".")]
    assert sorted(entries) == ["_SUCCESS", "kind=character", "kind=creature"]


def test_snapshot_merge_is_idempotent(spark, small_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "snapshots")
    store = st.snapshot_store(spark, path)
    saves = read_table(spark, small_dir, "snapshot_rows")
    store.write(st.merge_saves(store.read(), saves))
    once = spark_rows(store.read())
    store.write(st.merge_saves(store.read(), saves))
    assert spark_rows(store.read()) == once
    # Every encounter holds exactly one save.
    per = store.read().groupBy("encounter_id").agg({"saved_at": "count"}).collect()
    distinct = store.read().select("encounter_id", "saved_at").distinct().count()
    assert distinct == len(per)


def test_empty_store_keeps_schema(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "empty")
    store = st.snapshot_store(spark, path)
    store.write(spark.createDataFrame([], st.SNAPSHOT_STORE_SCHEMA))
    back = store.read()
    assert back.count() == 0
    assert back.schema == st.SNAPSHOT_STORE_SCHEMA


def test_retried_version_replaces_itself(spark, small_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "retry")
    store = st.roster_store(spark, path)
    roster = jobs.load_rosters(spark, small_dir)
    store.write(roster, version=7)
    store.write(roster, version=7)
    assert store.versions() == [7]
    assert spark_rows(store.read()) == spark_rows(roster)


def test_store_jobs_add_a_version_to_a_given_store(spark, small_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "rosters")
    first = spark_rows(jobs.write_rosters(spark, small_dir, path))
    assert spark_rows(jobs.write_rosters(spark, small_dir, path)) == first
    assert st.roster_store(spark, path).versions() == [1, 2]


def test_a_stream_job_goes_on_from_its_checkpoint(spark, small_dir):
    root = os.path.join(tempfile.mkdtemp(prefix="store-"), "stream")
    first = spark_rows(jobs.stream_ingest_requests(spark, small_dir, root))
    batches = os.listdir(f"{root}/requests")
    assert first and spark_rows(jobs.stream_ingest_requests(spark, small_dir, root)) == first
    assert os.listdir(f"{root}/requests") == batches
