"""Turn attribution as membership and turn requests stream in.

State is kept per encounter: a sealed prefix (entity states, members, turn
cursor, round and turn count after every request older than the watermark)
and the pending requests newer than it, at most two days' worth. Each batch
merges new requests into the pending list (dropping copies), replays the
pending list from the sealed prefix in ``request_id`` order, and emits the turn
requests from the earliest new request on with their actor and round -- or
``acting = false`` when the encounter had nobody active at that point. A late request can therefore
correct turns emitted earlier; the sink keeps the newest row per request.
Requests older than the watermark are then folded into the sealed prefix.
An encounter that empties keeps no members and no cursor. A timer removes the
state of an encounter that has ended, which is taken for granted once no
request has come for ``ENDED_AFTER_DAYS``.
"""

from __future__ import annotations

import bisect
import heapq
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from ..operators.validation import enrol_reject_reason
from ..schemas import CREATURE, KEY
from .requests import LATENESS
from .sinks import BatchLog
from .sources import stream_log
from .states import after_hour, start_with_state

TURN_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("encounter_id", T.LongType()),
    T.StructField("ts_us", T.LongType()), T.StructField("turn_no", T.LongType()),
    T.StructField("round_no", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("entity_id", T.LongType()), T.StructField("acting", T.BooleanType())])

_TURN_ROW = Row(*TURN_SCHEMA.fieldNames())

ENDED_AFTER_DAYS = 30
STORED_AT_ONCE = 10_000
_DAY_US = 86_400_000_000

# What is sealed: participants and deleted creatures (without an enrolment), the last actor's place in
# the turn order, round, turns so far, and the newest request's id and time.
_SEALED = ("entities array<struct<kind:string,entity_id:bigint,initiative:int,enrol_request_id:bigint>>, "
           "cursor array<bigint>, round bigint, turn bigint, request_id bigint, ts_us bigint")
_EVENT = ["request_id", "ts_us", "op", "kind", "entity_id", "initiative", "invalid", "known",
          "spawn_request_id"]
_PENDING = ("request_id bigint, ts_us bigint, op string, kind string, entity_id bigint, initiative int, "
            "invalid boolean, known boolean, spawn_request_id bigint")


def _stored(state: dict) -> tuple:
    """An encounter's sealed state as the value of its state variable."""
    entities = [(*who, *((-known[1][0], known[1][1]) if known[0] == "active" else (None, None)))
                for who, known in state["entities"].items()]
    return entities, state["cursor"] and list(state["cursor"]), state["round"], state["turn"], state["rid"], state["ts"]


def _loaded(value: tuple | None) -> dict:
    """The state that ``step`` works on; a new encounter has nobody in it."""
    entities, cursor, rnd, turn, rid, ts = value or ([], None, 1, 0, None, 0)
    active = {(kind, eid): (-initiative, enrol) for kind, eid, initiative, enrol in entities if enrol is not None}
    return {"entities": {(e[0], e[1]): ("active", active[e[0], e[1]]) if e[3] is not None else ("deleted",)
                         for e in entities},
            "members": {key: who for who, key in active.items()}, "order": sorted(active.values()),
            "cursor": cursor and tuple(cursor), "round": rnd, "turn": turn, "rid": rid, "ts": ts}


def step(state: dict, event: tuple):
    """Apply one request to an encounter's state; a turn request returns its row.

    ``order`` holds the keys of ``members`` in turn order.
    """
    rid, ts, op, kind, eid, initiative, invalid, known, spawn_rid = event
    if op == "advance":
        members, keys = state["members"], state["order"]
        if not members:
            return (rid, ts, None, None, None, None, False)
        if state["cursor"] is None:
            nxt, state["round"] = keys[0], 1
        else:
            i = bisect.bisect_right(keys, tuple(state["cursor"]))
            if i < len(keys):
                nxt = keys[i]
            else:
                nxt, state["round"] = keys[0], state["round"] + 1
        state["cursor"] = nxt
        state["turn"] += 1
        return (rid, ts, state["turn"], state["round"], *members[nxt], True)
    if invalid or not known or (spawn_rid is not None and rid < spawn_rid):
        return None
    entity = (kind, eid)
    current = state["entities"].get(entity)
    if op == "enrol" and current is None:
        key = (-initiative, rid)
        state["entities"][entity] = ("active", key)
        state["members"][key] = entity
        bisect.insort(state["order"], key)
    elif op == "withdraw" and current is not None and current[0] == "active":
        del state["members"][current[1]]
        del state["order"][bisect.bisect_left(state["order"], current[1])]
        del state["entities"][entity]
        if not state["members"]:
            state["cursor"], state["round"] = None, 1
    elif op == "delete" and current is None:
        state["entities"][entity] = ("deleted",)
    return None


class _Requests:
    """Requests of one encounter, each once.

    Nearly all requests of a long encounter are turn requests, so these are
    kept as plain numbers, an id and a time each.
    """

    def __init__(self, events: Iterable[tuple] = ()):
        self.turns, self.others = self._split(events)

    @staticmethod
    def _split(events: Iterable[tuple]) -> tuple[np.ndarray, dict]:
        turns, others = array("q"), {}
        for event in events:
            if event[2] == "advance":
                turns.extend(event[:2])
            else:
                others.setdefault((event[2], event[0]), event)
        turns = np.frombuffer(turns, np.int64).reshape(-1, 2)
        return turns[np.unique(turns[:, 0], return_index=True)[1]], others

    def add(self, events: Iterable[tuple]) -> int | None:
        """Take in what is new of ``events`` and return its smallest id."""
        turns, others = self._split(events)
        turns = turns[~np.isin(turns[:, 0], self.turns[:, 0])]
        others = {key: event for key, event in others.items() if key not in self.others}
        self.others |= others
        if len(turns):
            both = np.concatenate([self.turns, turns])
            self.turns = both[np.argsort(both[:, 0])]
        return min(chain((int(rid) for rid in turns[:1, 0]), (event[0] for event in others.values())), default=None)

    def newest_us(self) -> int:
        return max(chain((int(ts) for ts in self.turns[:, 1].max(keepdims=True, initial=0)),
                         (event[1] for event in self.others.values())))

    def __iter__(self) -> Iterator[tuple]:
        """All requests in ``request_id`` order."""
        turns = ((int(rid), int(ts), "advance", None, None, None, False, False, None) for rid, ts in self.turns)
        return heapq.merge(turns, sorted(self.others.values(), key=lambda e: e[0]), key=lambda e: e[0])


class EncounterTurns(StatefulProcessor):
    """Stateful step for one encounter; see the module docstring."""

    def init(self, handle) -> None:
        self.handle = handle
        self.sealed = handle.getValueState("sealed", _SEALED)
        self.pending = handle.getListState("pending", _PENDING)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        value = self.sealed.get()
        state = _loaded(value)
        pending = _Requests(tuple(e) for e in self.pending.get()) if value else _Requests()
        events = (tuple(row[name] for name in _EVENT) for row in rows)
        earliest = pending.add(e for e in events if state["rid"] is None or e[0] > state["rid"])
        if earliest is None:
            return
        replay = _loaded(value)
        for event in pending:
            turn = step(replay, event)
            if turn is not None and turn[0] >= earliest:
                yield _TURN_ROW(turn[0], *key, *turn[1:])
        state["ts"] = max(state["ts"], pending.newest_us())
        self._seal(state, pending, timerValues)
        self.handle.registerTimer(after_hour(state["ts"]))
        self.handle.registerTimer(after_hour(state["ts"] + ENDED_AFTER_DAYS * _DAY_US))

    def _seal(self, state: dict, requests: _Requests, timer_values) -> None:
        """Fold the requests before the watermark into the state and store the rest as pending."""
        watermark_us = timer_values.getCurrentWatermarkInMs() * 1000
        rest = iter(requests)
        for event in rest:
            if event[1] >= watermark_us:
                rest = chain([event], rest)
                break
            step(state, event)
            state["rid"] = event[0]
        self.sealed.update(_stored(state))
        # A list travels to the state store as one message, so a long one goes in parts.
        part = list(islice(rest, STORED_AT_ONCE))
        if part:
            self.pending.put(part)
        else:
            self.pending.clear()
        while part := list(islice(rest, STORED_AT_ONCE)):
            self.pending.appendList(part)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        value = self.sealed.get()
        if value and timerValues.getCurrentWatermarkInMs() * 1000 > value[5] + ENDED_AFTER_DAYS * _DAY_US:
            self.sealed.clear()
            self.pending.clear()
        elif value:
            self._seal(_loaded(value), _Requests(tuple(e) for e in self.pending.get()), timerValues)
        yield from ()

    def close(self) -> None:
        pass


def event_stream(spark: SparkSession, source_dir: str, known: DataFrame,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Turn and membership requests as one stream, each log with its own watermark."""
    def log(name: str) -> DataFrame:
        return stream_log(spark, source_dir, name, max_files_per_trigger).withWatermark(
            "ts", LATENESS)
    none_str, none_long, none_int = (F.lit(None).cast(t) for t in ("string", "bigint", "int"))
    adv = log("turn_advances").select(
        "encounter_id", "request_id", "ts", F.lit("advance").alias("op"),
        none_str.alias("kind"), none_long.alias("entity_id"), none_int.alias("initiative"),
        F.lit(False).alias("invalid"))
    enrol_log = log("enrol_requests")
    enrol = enrol_log.select(
        "encounter_id", "request_id", "ts", F.lit("enrol").alias("op"), "kind", "entity_id",
        "initiative", enrol_reject_reason(enrol_log).isNotNull().alias("invalid"))
    withdraw = log("withdraw_requests").select(
        "encounter_id", "request_id", "ts", F.lit("withdraw").alias("op"), "kind", "entity_id",
        none_int.alias("initiative"), F.lit(False).alias("invalid"))
    delete = log("delete_requests").select(
        "encounter_id", "request_id", "ts", F.lit("delete").alias("op"),
        F.lit(CREATURE).alias("kind"), "entity_id", none_int.alias("initiative"),
        F.lit(False).alias("invalid"))
    events = adv.unionByName(enrol).unionByName(withdraw).unionByName(delete)
    entities = known.select(*KEY, "spawn_request_id", F.lit(True).alias("known"))
    return (events.join(entities, KEY, "left")
            .select("encounter_id", "request_id", F.unix_micros("ts").alias("ts_us"), "ts", "op",
                    "kind", "entity_id", "initiative", "invalid",
                    F.coalesce(F.col("known"), F.lit(False)).alias("known"),
                    "spawn_request_id"))


def start_turns(spark: SparkSession, source_dir: str, known: DataFrame, table_path: str,
                checkpoint: str, trigger: dict | None = None,
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run the turn stream into a log of per-request attributions."""
    log = BatchLog(spark, table_path, TURN_SCHEMA)
    rows = (event_stream(spark, source_dir, known, max_files_per_trigger)
            .groupBy("encounter_id").transformWithState(EncounterTurns(), TURN_SCHEMA, "Update", "EventTime"))

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)

    return start_with_state(spark, rows.writeStream.outputMode("update").foreachBatch(write)
                            .option("checkpointLocation", checkpoint)
                            .trigger(**(trigger or {"availableNow": True})))


def read_turns(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest attribution of every turn request that found someone to act."""
    return (BatchLog(spark, table_path, TURN_SCHEMA).latest(["request_id"]).where("acting")
            .select("request_id", "encounter_id", F.timestamp_micros("ts_us").alias("ts"),
                    "turn_no", "round_no", "kind", "entity_id"))
