"""Periodic saves of every encounter's active list while requests stream in.

Each trigger (every 60 seconds of processing time by default) lands the
micro-batch's requests in per-log tables keyed by batch id, then saves the
encounters that they touch.

The stream keeps the complete state of every encounter up to a point that no
late request can precede any more (``plans.state``), and beside it the requests
made since. A save starts from that state: it reads those later requests only,
so a late one still counts in its place, and its cost follows what is new, not
how long play has gone on. Once a day's worth of requests can no longer
change, they move into the state.

The rows of the touched encounters replace theirs in a new version of the
snapshot store, numbered after the batch. A retried batch therefore writes the
same version. A failed save is tried again at the next tick, also when no
request has arrived since. A save that keeps failing stops the stream with its
error; a restart from the checkpoint takes the same batch again.
"""

from __future__ import annotations

import logging
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..plans.state import first_state, resume, state_of, state_store
from ..schemas import TABLES
from ..session import passing_tables
from ..sources import stores as st
from ..sources.rosters import load_rosters
from ..sources.tables import read_table
from .requests import LATENESS
from .sinks import BATCH, BatchLog
from .sources import stream_log

LOGS = ["enrol_requests", "withdraw_requests", "spawn_requests", "delete_requests",
        "hp_changes", "turn_advances"]
SAVE_EVERY = {"processingTime": "60 seconds"}
TICK_SECONDS = 60.0
ATTEMPTS = 5
#: Requests move into the state when this much request time has become final.
SETTLE_EVERY = "1 day"

_log = logging.getLogger(__name__)


def _wide_columns() -> list[T.StructField]:
    """Every column of the six logs once, in first-seen order."""
    seen: dict[str, T.StructField] = {}
    for name in LOGS:
        for field in TABLES[name].fields:
            seen.setdefault(field.name, field)
    return list(seen.values())


def envelope_stream(spark: SparkSession, source_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The six logs as one stream: a ``log`` tag plus every log's columns (null if absent)."""
    wide = _wide_columns()
    parts = []
    for name in LOGS:
        own = set(TABLES[name].fieldNames())
        parts.append(stream_log(spark, source_dir, name, max_files_per_trigger).select(
            F.lit(name).alias("log"),
            *[F.col(f.name) if f.name in own else F.lit(None).cast(f.dataType).alias(f.name)
              for f in wide]))
    return reduce(DataFrame.unionByName, parts)


class SnapshotSaver:
    """Landed requests, encounter states and the snapshot store of one streaming job.

    The state store, the snapshot store and the requests left over when the
    state was written use the number of the batch plus one as their version;
    version 0 holds the static rosters and saved lists.
    """

    def __init__(self, spark: SparkSession, static_dir: str, root: str):
        self.spark = spark
        self.static_dir = static_dir
        self.landing, self.left_over = ({name: BatchLog(spark, f"{root}/{part}/{name}", TABLES[name]) for name in LOGS}
                                        for part in ("landing", "left_over"))
        self.states = state_store(spark, f"{root}/states")
        self.store = st.snapshot_store(spark, f"{root}/store", st.EXPORT_STORE_SCHEMA)

    def land(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for name in LOGS:
            rows = batch.where(F.col("log") == name).select(*TABLES[name].fieldNames())
            self.landing[name].write(rows, batch_id)
        batch.unpersist()

    def _initial(self) -> DataFrame:
        saves = read_table(self.spark, self.static_dir, "snapshot_rows")
        return st.merge_saves(self.spark.createDataFrame([], st.SNAPSHOT_STORE_SCHEMA), saves) \
            .select(*st.EXPORT_STORE_SCHEMA.fieldNames())

    def unsettled(self) -> dict[str, DataFrame]:
        """The requests that the stored state does not cover, by log."""
        version = self.states.versions()[-1]
        return {name: self.landing[name].read().where(F.col(BATCH) >= version)
                .unionByName(self.left_over[name].read().where(F.col(BATCH) == version)).drop(BATCH) for name in LOGS}

    def _final_until(self, batch_id: int) -> int | None:
        """The time (in microseconds) before which no request can arrive any more, if a day's worth of requests lies before it.

        A log's rows come in order of arrival, so what follows a batch arrived
        later than the log's rows in it; a log without rows in the batch has
        none waiting. The slowest log decides.
        """
        times = [log.read().where(F.col(BATCH) == batch_id).agg(F.max("received_at").alias("newest"))
                 for log in self.landing.values()]
        times += [log.agg(F.min("ts").alias("oldest")) for log in self.unsettled().values()]
        # Request ids follow the time in milliseconds, so a whole one keeps their order.
        final = F.date_trunc("millisecond", F.min("newest") - F.expr(f"interval {LATENESS}"))
        due = (reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), times)
               .agg(final.alias("final"), F.min("oldest").alias("oldest"))
               .where(f"final - interval {SETTLE_EVERY} >= oldest").select(F.unix_micros("final")).first())
        return due and due[0]

    def settle(self, batch_id: int) -> None:
        """Move the requests that can no longer change into the stored state."""
        if self.states.versions()[-1] > batch_id:
            return
        final = self._final_until(batch_id)
        if final is None:
            return
        is_final = F.unix_micros("ts") < final
        logs = self.unsettled()
        settled = {name: log.where(is_final) for name, log in logs.items()}
        changed = reduce(DataFrame.unionByName, [log.select("encounter_id") for log in settled.values()]).distinct()
        state = self.states.read()
        model = resume(self.spark, state.join(changed, "encounter_id", "left_semi"), settled)
        for name, log in logs.items():
            self.left_over[name].write(log.where(~is_final), batch_id + 1)
        self.states.write(state.join(changed, "encounter_id", "left_anti").unionByName(state_of(model)), batch_id + 1)

    def save(self, batch_id: int) -> None:
        """Replace the rows of every encounter with requests since the last good save."""
        if not self.states.versions():
            self.states.write(first_state(load_rosters(read_table(self.spark, self.static_dir, "pool_rows"))), 0)
        if not self.store.versions():
            self.store.write(self._initial(), version=0)
        since = self.store.versions()[-1]
        if since > batch_id:
            return
        touched = reduce(DataFrame.unionByName, [
            log.read().where(F.col(BATCH) >= since).select("encounter_id")
            for log in self.landing.values()]).distinct()
        if not touched.take(1):
            return
        with passing_tables(self.spark):
            self.settle(batch_id)
            own = {name: log.join(touched, "encounter_id", "left_semi") for name, log in self.unsettled().items()}
            model = resume(self.spark, self.states.read().join(touched, "encounter_id", "left_semi"), own)
            self.store.write(model.checkpointed(self.store.read()), version=batch_id + 1)


def start_snapshot(spark: SparkSession, source_dir: str, static_dir: str, root: str,
                   checkpoint: str, trigger: dict | None = None,
                   max_files_per_trigger: int | None = None,
                   retry_seconds: float = TICK_SECONDS) -> StreamingQuery:
    """Land streamed requests and save the snapshot store at every trigger.

    ``retry_seconds`` is the wait before a failed save is tried again.
    """
    saver = SnapshotSaver(spark, static_dir, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        saver.land(batch, batch_id)
        for attempt in range(1, ATTEMPTS + 1):
            try:
                return saver.save(batch_id)
            except Exception:
                if attempt == ATTEMPTS:
                    raise
                _log.exception("snapshot save of batch %s failed; the next tick retries it", batch_id)
                time.sleep(retry_seconds)

    return (envelope_stream(spark, source_dir, max_files_per_trigger).writeStream
            .foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or SAVE_EVERY)).start())


def read_snapshot_store(spark: SparkSession, root: str) -> DataFrame:
    """The newest saved version of the snapshot store."""
    return st.snapshot_store(spark, f"{root}/store", st.EXPORT_STORE_SCHEMA).read()
