"""Hit points kept current as changes stream in, and knockout alerts.

Changes are applied per stay in ``request_id`` order even when they arrive
late. Each stay has its own state, in one value:

* its value and count after every change older than the watermark (no earlier
  change can still arrive), and
* the pending changes newer than the watermark, at most two days' worth, as
  plain numbers.

Each batch merges the new changes into the pending ones (dropping copies),
applies them again from the settled value, and emits the changes from the
earliest new one on, as only their values can differ from what was emitted
before; the sink keeps the newest row per request. A timer removes the state of
a closed stay once the watermark has passed its end, and settles an open one
that stops receiving changes with many of them pending; a few wait for its next
change.

Every access to the state store is an exchange with it, so the states of many
stays lie together under one key: those of encounters that began at about the
same time, which also change at about the same time. The number of exchanges
then follows the time that play covers and not the number of stays.
"""

from __future__ import annotations

import pickle
from array import array
from collections import namedtuple
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from ..operators.hitpoints import STAY, stays_with_baseline, status_of
from ..schemas import KEY
from .requests import LATENESS
from .sinks import BatchLog
from .sources import stream_log
from .states import after_hour, start_with_state

HISTORY_SCHEMA = T.StructType([
    T.StructField("encounter_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("entity_id", T.LongType()), T.StructField("enrol_request_id", T.LongType()),
    T.StructField("request_id", T.LongType()), T.StructField("ts_us", T.LongType()),
    T.StructField("delta", T.LongType()), T.StructField("previous", T.LongType()),
    T.StructField("hitpoints", T.LongType()), T.StructField("change_no", T.LongType())])

_HISTORY_ROW = Row(*HISTORY_SCHEMA.fieldNames())

ALERT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("encounter_id", T.LongType()),
    T.StructField("kind", T.StringType()), T.StructField("entity_id", T.LongType()),
    T.StructField("ts_us", T.LongType()), T.StructField("alert", T.BooleanType())])


#: Stays share a key if their encounter ids agree above these bits (ids rise with time: about 37 hours) and
#: their own hashes fall into the same one of ``PARTS``, which keeps the stays of a very busy encounter apart.
#: Any values give the same hit points.
SHARED_BITS = 49
PARTS = 64

#: An open stay with more pending changes than this gets a timer that settles them.
FEW_PENDING = 64


def _pack(changes: list[tuple]) -> bytes:
    """Changes of three 64-bit numbers each (request id, time and delta) as bytes."""
    return array("q", [number for change in changes for number in change]).tobytes()


def _unpack(packed: bytes) -> list[tuple]:
    numbers = iter(array("q", bytes(packed)))
    return list(zip(numbers, numbers, numbers))


def _apply(value: int, delta: int) -> int:
    return max(0, value + delta) if delta < 0 else value + delta


class StayHitpoints(StatefulProcessor):
    """Stateful step for one stay; see the module docstring."""

    def init(self, handle) -> None:
        self.handle = handle
        self.settled = handle.getValueState(
            "settled", "value bigint, changes bigint, request_id bigint, end_us bigint, pending binary")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        value, changes, last, end_us, packed = self.settled.get() or (None, 0, None, None, b"")
        pending = {p[0]: p for p in _unpack(packed)}
        earliest = None
        for row in rows:
            if value is None:
                value, end_us = row.start_hitpoints, row.end_us
            if row.request_id in pending or (last is not None and row.request_id <= last):
                continue
            pending[row.request_id] = (row.request_id, row.ts_us, row.delta)
            earliest = row.request_id if earliest is None else min(earliest, row.request_id)
        if earliest is None:
            return
        ordered = [pending[rid] for rid in sorted(pending)]
        current = value
        for n, (rid, ts_us, delta) in enumerate(ordered, changes + 1):
            after = _apply(current, delta)
            if rid >= earliest:
                yield _HISTORY_ROW(*key, rid, ts_us, delta, current, after, n)
            current = after
        left = self._settle((value, changes, last, end_us), ordered, timerValues)
        if end_us is not None:
            self.handle.registerTimer(after_hour(end_us))
        elif left > FEW_PENDING:
            self.handle.registerTimer(after_hour(max(p[1] for p in ordered)))

    def _settle(self, settled: tuple, ordered: list[tuple], timer_values) -> int:
        """Apply the changes before the watermark for good; store and count the rest as pending."""
        value, changes, last, end_us = settled
        watermark_us = timer_values.getCurrentWatermarkInMs() * 1000
        n = next((i for i, p in enumerate(ordered) if p[1] >= watermark_us), len(ordered))
        for rid, _, delta in ordered[:n]:
            value, changes, last = _apply(value, delta), changes + 1, rid
        self.settled.update((value, changes, last, end_us, _pack(ordered[n:])))
        return len(ordered) - n

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        settled = self.settled.get()
        if settled and settled[3] is None:
            self._settle(tuple(settled[:4]), _unpack(settled[4]), timerValues)
        elif settled:
            self.settled.clear()
        yield from ()

    def close(self) -> None:
        pass


_Change = namedtuple("_Change", "request_id ts_us delta start_hitpoints end_us")

# Every value that crosses between Spark and Python costs a conversion, so a change arrives as one text.
_NUMBERS = ["encounter_id", "entity_id", "enrol_request_id", "request_id", "ts_us", "delta", "start_hitpoints", "end_us"]


class _StayState:
    """The state value and the timers of one stay, kept within the state of its group."""

    def __init__(self, value: tuple | None = None, timers: tuple = ()):
        self.value, self.timers = value, set(timers)

    def getValueState(self, name: str, schema: str) -> _StayState:
        return self

    def get(self) -> tuple | None:
        return self.value

    def update(self, value: tuple) -> None:
        self.value = value

    def clear(self) -> None:
        self.value = None

    def registerTimer(self, at_ms: int) -> None:
        self.timers.add(at_ms)


class SharedHitpoints(StatefulProcessor):
    """Runs ``StayHitpoints`` for each stay of a group, on one state value and one timer for all of them."""

    def init(self, handle) -> None:
        self.handle = handle
        self.group = handle.getValueState("group", "stays binary")

    def _load(self) -> dict[tuple, tuple]:
        stored = self.group.get()
        return pickle.loads(bytes(stored[0])) if stored else {}

    def _store(self, stays: dict[tuple, tuple]) -> None:
        if not stays:
            return self.group.clear()
        self.group.update((pickle.dumps(stays),))
        due = min((at for _, timers in stays.values() for at in timers), default=None)
        if due is not None:
            self.handle.registerTimer(due)

    def _step(self, stays: dict[tuple, tuple], stay: tuple) -> tuple[StayHitpoints, _StayState]:
        own, step = _StayState(*stays.pop(stay, ())), StayHitpoints()
        step.init(own)
        return step, own

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        arrived: dict[tuple, tuple] = {}
        for row in rows:
            *numbers, kind = row[-1].split(",", len(_NUMBERS))
            encounter_id, entity_id, enrol_request_id, request_id, ts_us, delta, start, end_us = (
                int(n) if n else None for n in numbers)
            stay = encounter_id, kind, entity_id, enrol_request_id
            if stay not in arrived:
                arrived[stay] = start, end_us, array("q")
            arrived[stay][2].extend((request_id, ts_us, delta))
        stays = self._load()
        for stay, (start, end_us, changes) in arrived.items():
            step, own = self._step(stays, stay)
            numbers = iter(changes)
            yield from step.handleInputRows(
                stay, (_Change(*change, start, end_us) for change in zip(numbers, numbers, numbers)), timerValues)
            if own.value:
                stays[stay] = own.value, tuple(own.timers)
        self._store(stays)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        stays, now = self._load(), timerValues.getCurrentWatermarkInMs()
        for stay in [stay for stay, (_, timers) in stays.items() if timers and min(timers) <= now]:
            step, own = self._step(stays, stay)
            own.timers = {at for at in own.timers if at > now}
            yield from step.handleExpiredTimer(stay, timerValues, expiredTimerInfo)
            if own.value:
                stays[stay] = own.value, tuple(own.timers)
        self._store(stays)

    def close(self) -> None:
        pass


def history_stream(spark: SparkSession, source_dir: str, stays: DataFrame, baseline: DataFrame,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming hit-point history: each batch emits the changes whose values are new or corrected."""
    changes = (stream_log(spark, source_dir, "hp_changes", max_files_per_trigger)
               .where(F.col("delta").isNotNull())
               .withWatermark("ts", LATENESS)
               .select(*KEY, "request_id", "ts", F.unix_micros("ts").alias("ts_us"), "delta"))
    starts = stays_with_baseline(stays, baseline).select(
        *STAY, "withdraw_request_id", F.unix_micros("withdraw_ts").alias("end_us"), "start_hitpoints")
    inside = changes.join(starts, KEY, "inner").where(
        (F.col("request_id") > F.col("enrol_request_id"))
        & (F.col("withdraw_request_id").isNull()
           | (F.col("request_id") < F.col("withdraw_request_id"))))
    group = F.shiftright("encounter_id", SHARED_BITS) * PARTS + F.pmod(F.xxhash64(*STAY), F.lit(PARTS))
    change = F.concat_ws(",", *[F.coalesce(F.col(n).cast("string"), F.lit("")) for n in _NUMBERS], "kind")
    return (inside.select(group.alias("group"), "ts", change.alias("change"))
            .groupBy("group").transformWithState(SharedHitpoints(), HISTORY_SCHEMA, "Update", "EventTime"))


def start_hitpoints(spark: SparkSession, source_dir: str, stays: DataFrame, baseline: DataFrame,
                    history_path: str, alerts_path: str, checkpoint: str,
                    trigger: dict | None = None,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run the history stream into a history log and a knockout alert log.

    An alert row is written for every emitted change, true when the change
    knocks a standing participant down; a later recomputation that clears
    it writes ``alert = false``, so a wrong alert does not remain.
    """
    history = BatchLog(spark, history_path, HISTORY_SCHEMA)
    alerts = BatchLog(spark, alerts_path, ALERT_SCHEMA)
    rows = history_stream(spark, source_dir, stays, baseline, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        history.write(batch, batch_id)
        alerts.write(batch.select(
            "request_id", "encounter_id", "kind", "entity_id", "ts_us",
            ((F.col("previous") > 0) & (F.col("hitpoints") == 0)).alias("alert")), batch_id)
        batch.unpersist()

    return start_with_state(spark, rows.writeStream.outputMode("update").foreachBatch(write)
                            .option("checkpointLocation", checkpoint)
                            .trigger(**(trigger or {"availableNow": True})))


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """Newest values of every change written by the stream."""
    return BatchLog(spark, history_path, HISTORY_SCHEMA).latest(["request_id"])


def read_final_hitpoints(spark: SparkSession, history_path: str, participants: DataFrame,
                         baseline: DataFrame) -> DataFrame:
    """Current hit points of the final participants from the streamed history."""
    last = (read_history(spark, history_path).groupBy(*STAY)
            .agg(F.max_by("hitpoints", "request_id").alias("_last"),
                 F.count(F.lit(1)).alias("changes")))
    hp = F.coalesce(F.col("_last"), F.col("start_hitpoints"))
    return (stays_with_baseline(participants, baseline).select(*STAY, "start_hitpoints")
            .join(last, STAY, "left")
            .select(*KEY, hp.alias("hitpoints"),
                    F.coalesce(F.col("changes"), F.lit(0)).alias("changes"),
                    status_of(hp).alias("status")))


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Standing knockout alerts: the newest decision per change, where it is an alert."""
    return (BatchLog(spark, alerts_path, ALERT_SCHEMA).latest(["request_id"])
            .where("alert")
            .select("request_id", *KEY, F.timestamp_micros("ts_us").alias("ts")))
