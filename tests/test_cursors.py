"""Cursors, cleared stores and streamed folder tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from skirmish import jobs
from skirmish.operators.turns import encounter_cursors
from skirmish.schemas import TABLES
from skirmish.sources import stores as st
from skirmish.streaming.sources import stream_log


def test_cursors_survive_departures_and_drop_when_emptied(spark):
    # Made-up encounters: 1 the last actor left, 2 emptied and joined again, 3 one participant, 4 nobody ever.
    stays = spark.createDataFrame([
        (1, "character", 1, 10, 20, None), (1, "creature", 1, 11, 15, 40), (1, "character", 2, 12, 5, None),
        (2, "character", 1, 10, 9, 40), (2, "character", 2, 50, 3, None), (3, "character", 7, 10, 9, None)],
        "encounter_id long, kind string, entity_id long, enrol_request_id long, initiative int, "
        "withdraw_request_id long")
    turns = spark.createDataFrame([
        (1, 30, 2, "character", 1), (1, 31, 2, "creature", 1), (2, 30, 4, "character", 1), (3, 30, 5, "character", 7)],
        "encounter_id long, request_id long, round_no long, kind string, entity_id long")
    encounters = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "encounter_id long")
    got = {r[0]: tuple(r)[1:] for r in encounter_cursors(encounters, stays, turns, chunk_bits=3).collect()}
    assert got == {1: (2, "creature", 1, "character", 2, 2), 2: (1, None, None, "character", 2, 1),
                   3: (5, "character", 7, "character", 7, 6), 4: (1, None, None, None, None, None)}


def test_reset_clears_only_older_saves(spark, odd_dir):
    store_path = tempfile.mkdtemp() + "/store"
    jobs.reset_encounters(spark, odd_dir, store_path)
    kept = st.snapshot_store(spark, store_path).read()
    expected = spark.sql(f"""
        with resets as (select encounter_id, max(ts) ts, max_by(op, request_id) last_op from
                (select encounter_id, request_id, op, if(op = 'reset', ts, null) ts
                 from parquet.`{odd_dir}/control_requests.parquet`) group by 1),
             saves as (select encounter_id, max(saved_at) at from parquet.`{odd_dir}/snapshot_rows.parquet` group by 1)
        select encounter_id from saves left join resets using (encounter_id)
        where last_op is null or last_op <> 'reset' or at > ts""")
    assert {r[0] for r in kept.select("encounter_id").distinct().collect()} == {r[0] for r in expected.collect()}
    versions = st.snapshot_store(spark, store_path).versions()
    jobs.reset_encounters(spark, odd_dir, store_path)
    assert len(st.snapshot_store(spark, store_path).versions()) == len(versions) + 1


def test_streams_read_folders_and_refuse_absent_logs(spark, small_dir):
    root = tempfile.mkdtemp()
    rows = spark.read.schema(TABLES["hp_changes"]).parquet(f"{small_dir}/hp_changes.parquet")
    rows.repartition(3).write.parquet(f"{root}/hp_changes.parquet")
    for number, source in enumerate((root, small_dir)):
        query = (stream_log(spark, source, "hp_changes").writeStream.format("memory")
                 .queryName(f"log_{number}").trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table(f"log_{number}").count() == rows.count()
    with pytest.raises(FileNotFoundError):
        stream_log(spark, root, "turn_advances")
    assert os.listdir(root)
