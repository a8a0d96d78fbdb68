"""Replaying every request of an encounter, loads, saves, resets and restarts included.

Rules, in ``request_id`` order per encounter:

* spawn -- an accepted request creates ``amount`` creatures with the next
  ids after the largest live id of either kind (a deleted creature's id is
  free again), at the request's hit points;
* enrol, withdraw, delete -- as in the membership replay, against the live
  entities; a withdrawn participant returns with its baseline;
* save -- only while nobody is active: the live entities become the stored
  rosters;
* reset -- always: the stored rosters come back, every stay closes, nobody
  is active, the cursor is dropped and saved lists up to now are cleared;
* load -- only while nobody is active: the stored rosters come back and the
  newest saved list made before the load (and after the last reset) becomes
  the active list with its saved names, armor, hit points, initiatives and
  marker; a restored participant keeps the saved name and armor when it
  leaves, and one without a stored baseline leaves with its saved hit points;
* restart -- as a load that is never refused: open stays close first;
* hit-point changes apply to the stay open at their request, with the zero
  floor; turn requests follow the successor rule, continuing from a loaded
  marker in round 1.

Only spawns, membership and control requests need to be folded in order,
one encounter at a time. Hit-point changes then go through the chunked
floored scan per stay, and turn requests are counted per segment between
folded requests, so the large logs are never gathered by encounter.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from datetime import datetime
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.scan import DEFAULT_CHUNK_BITS, floored_running_values, running_sums
from ..schemas import CREATURE, KEY
from ..session import materialize
from .validation import accepted_spawns, enrol_reject_reason

#: What the fold writes: stays, entities, cursors, control outcomes and stored roster rows.
FOLDED = ("encounter_id bigint, row_type string, kind string, entity_id bigint, state string, name string, "
          "armor_class int, hitpoints bigint, initiative int, open_rid bigint, close_rid bigint, "
          "is_current boolean, round_no bigint, request_id bigint, op string, applied boolean, "
          "available bigint, active bigint, ts timestamp, creatures_gone bigint, restored_at timestamp")
ROWS_AT_ONCE = 10_000
MEMBERSHIP_LOGS = ["spawn_requests", "enrol_requests", "withdraw_requests", "delete_requests", "control_requests"]


class _Encounter:
    """Live state of one encounter while its folded requests are applied."""

    def __init__(self, stored: dict, saves: dict):
        self.stored, self.saves = stored, saves
        self.stays: list[dict] = []
        self.open: dict = {}
        self.cleared = None
        self._reload()

    def _reload(self, rid: int | None = None, op: str | None = None) -> None:
        """Everybody stored is available and nobody is active; open stays end with request ``rid``."""
        for stay in self.open.values():
            stay.update(close_rid=rid, op=op)
        self.open, self.members = {}, {}
        self.live = {who: {**values, "state": "available"} for who, values in self.stored.items()}
        self._forget_turns()

    def _forget_turns(self) -> None:
        self.cursor, self.actor, self.round = None, None, 1

    def _enter(self, who: tuple, key: tuple, hitpoints: int, rid: int, op: str = "enrol") -> None:
        self.members[key] = who
        self.live[who].update(state="active", initiative=-key[0], key=key)
        self.open[who] = {"row_type": "stay", "kind": who[0], "entity_id": who[1], "hitpoints": hitpoints,
                          "initiative": -key[0], "open_rid": rid, "state": op}
        self.stays.append(self.open[who])

    def newest_save(self, until=None) -> datetime | None:
        """When the newest list after the last reset and not after ``until`` was saved, if there is one."""
        return max((at for at in self.saves if (until is None or at <= until)
                    and (self.cleared is None or at > self.cleared)), default=None)

    def advance(self, count: int) -> None:
        keys = sorted(self.members)
        if not count or not keys:
            return
        place = 0 if self.cursor is None else bisect.bisect_right(keys, self.cursor)
        rounds, last = divmod(place + count - 1, len(keys))
        self.round += rounds
        self.cursor, self.actor = keys[last], self.members[keys[last]]

    def spawn(self, request: dict) -> None:
        top = max((who[1] for who, v in self.live.items() if v["state"] != "deleted"), default=0)
        for i in range(1, request["amount"] + 1):
            name = request["name"] if request["amount"] == 1 else f"{request['name']} {i}"
            self.live[CREATURE, top + i] = {"name": name, "armor_class": request["armor_class"],
                                            "hitpoints": request["hitpoints"], "state": "available"}

    def enrol(self, request: dict) -> None:
        who = request["kind"], request["entity_id"]
        found = self.live.get(who)
        if not request["invalid"] and found and found["state"] == "available":
            self._enter(who, (-request["initiative"], request["request_id"], 0), found["hitpoints"],
                        request["request_id"])

    def withdraw(self, request: dict) -> None:
        who = request["kind"], request["entity_id"]
        if who in self.open:
            self.open.pop(who)["close_rid"] = request["request_id"]
            del self.members[self.live[who]["key"]]
            self.live[who]["state"] = "available"
            if not self.members:
                self._forget_turns()

    def delete(self, request: dict) -> None:
        found = self.live.get((CREATURE, request["entity_id"]))
        if found and found["state"] == "available":
            found["state"] = "deleted"

    def control(self, request: dict) -> bool:
        """Apply a control request or restart unless it is refused."""
        op, rid = request["op"], request["request_id"]
        if op not in ("reset", "restart") and (self.members or op not in ("save", "load")):
            return False
        if op == "save":
            self.stored = {who: {c: v[c] for c in ("name", "armor_class", "hitpoints")}
                           for who, v in self.live.items() if v["state"] != "deleted"}
            return True
        self._reload(rid, op)
        if op == "reset":
            self.cleared = max(self.cleared or request["ts"], request["ts"])
            return True
        for row in self.saves.get(self.newest_save(request["ts"]), ()):
            who = row["kind"], row["entity_id"]
            found = self.live.setdefault(who, {"hitpoints": row["hitpoints"]})
            found.update(name=row["name"], armor_class=row["armor_class"])
            key = -row["initiative"], rid, row["order_no"]
            self._enter(who, key, row["hitpoints"], rid, op)
            if row["is_current"]:
                self.cursor, self.actor = key, who
        return True

    def restart(self, request: dict) -> dict:
        """Apply a restart; returns what it cost beyond the stays that it ended."""
        before, round_no = self.creatures(), self.round
        self.control(request)
        return {"round_no": round_no, "creatures_gone": len(before - self.creatures()),
                "restored_at": self.newest_save(request["ts"])}

    def creatures(self) -> set[tuple]:
        return {who for who, v in self.live.items() if who[0] == CREATURE and v["state"] != "deleted"}

    def count(self, state: str) -> int:
        return sum(v["state"] == state for v in self.live.values())


def _entity_row(row_type: str, who: tuple, values: dict, **more) -> dict:
    return {"row_type": row_type, "kind": who[0], "entity_id": who[1], "name": values["name"],
            "armor_class": values["armor_class"], "hitpoints": values["hitpoints"], **more}


def fold_encounter(rows: list[dict]) -> Iterator[dict]:
    """Fold the requests of one encounter; yields rows of ``FOLDED`` without the encounter."""
    parts: dict[str, list[dict]] = {"roster": [], "save": [], "request": [], "segment": []}
    for row in rows:
        parts[row["row_type"]].append(row)
    saves: dict = {row["ts"]: [] for row in parts["save"]}
    for row in sorted((r for r in parts["save"] if r["kind"]), key=itemgetter("order_no")):
        saves[row["ts"]].append(row)
    turns = {row["order_no"]: row["amount"] for row in parts["segment"]}
    now = _Encounter({(r["kind"], r["entity_id"]): {c: r[c] for c in ("name", "armor_class", "hitpoints")}
                      for r in parts["roster"]}, saves)
    now.advance(turns.get(0, 0))
    steps = {"spawn": now.spawn, "enrol": now.enrol, "withdraw": now.withdraw, "delete": now.delete}
    for number, request in enumerate(sorted(parts["request"], key=itemgetter("request_id")), 1):
        if request["state"] in steps:
            steps[request["state"]](request)
        else:
            made = {c: request[c] for c in ("request_id", "op", "ts")}
            cost = now.restart(request) if request["op"] == "restart" else {}
            applied = bool(cost) or now.control(request)
            yield {"row_type": "control", **made, "applied": applied, "available": now.count("available"),
                   "active": now.count("active"), **cost}
            if applied and request["op"] == "save":
                for who, values in now.stored.items():
                    yield _entity_row("stored", who, values, **made)
        now.advance(turns.get(number, 0))
    yield from now.stays
    for who, values in now.live.items():
        if values["state"] != "deleted":
            active = values["state"] == "active"
            yield _entity_row("entity", who, values, state=values["state"], round_no=now.round,
                              initiative=values["initiative"] if active else None,
                              is_current=active and values["key"] == now.cursor)
    for row in now.saves.get(now.newest_save(), ()):
        yield _entity_row("entity", (row["kind"], row["entity_id"]), row, state="saved",
                          initiative=row["initiative"], is_current=row["is_current"])
    kind, entity_id = now.actor or (None, None)
    yield {"row_type": "entity", "kind": kind, "entity_id": entity_id, "state": "cursor", "round_no": now.round}


def fold_requests(roster: DataFrame, snapshot_rows: DataFrame, saves: DataFrame, logs: dict[str, DataFrame],
                  chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Fold the small request logs of every encounter (columns ``FOLDED``).

    ``roster`` is the typed stored roster, ``snapshot_rows`` the saved lists
    and ``saves`` all of them restored (``restore_snapshots(...,
    newest_only=False)``). ``logs`` holds the request logs by name;
    ``turn_advances`` and ``restarts`` may be left out. A stay's ``state``
    names what began it (enrol, load or restart) and its ``op`` the reset, load
    or restart that ended it; a restart's ``round_no`` is the round before it.
    """
    enrol = logs["enrol_requests"]
    control = logs["control_requests"].select("encounter_id", "request_id", "ts", "op")
    if "restarts" in logs:
        control = control.unionByName(logs["restarts"].select("encounter_id", "request_id", "ts",
                                                              F.lit("restart").alias("op")))
    request = ["encounter_id", "request_id"]
    parts = {"spawn": accepted_spawns(logs["spawn_requests"]).select(*request, "name", "armor_class", "hitpoints",
                                                                     "amount"),
             "enrol": enrol.select(*request, "kind", "entity_id", "initiative",
                                   enrol_reject_reason(enrol).isNotNull().alias("invalid")),
             "withdraw": logs["withdraw_requests"].select(*request, "kind", "entity_id"),
             "delete": logs["delete_requests"].select(*request, "entity_id"),
             "control": control}
    requests = None
    for state, rows in parts.items():
        rows = rows.dropDuplicates(["request_id"]).withColumns({"row_type": F.lit("request"), "state": F.lit(state)})
        requests = rows if requests is None else requests.unionByName(rows, allowMissingColumns=True)
    rows = [requests,
            roster.select(F.lit("roster").alias("row_type"), *KEY, "name", "armor_class", "hitpoints"),
            saves.select(F.lit("save").alias("row_type"), *KEY, "name", "armor_class", "hitpoints", "initiative",
                         "is_current", F.col("pos").alias("order_no"), F.col("saved_at").alias("ts")),
            # A save whose rows were all refused still is the newest save.
            snapshot_rows.select("encounter_id", F.col("saved_at").alias("ts")).distinct()
            .withColumn("row_type", F.lit("save"))]
    if "turn_advances" in logs:
        both = (requests.select(*request, F.lit(1).alias("folded"))
                .unionByName(logs["turn_advances"].select(*request, F.lit(0).alias("folded"))))
        placed = running_sums(both, ["encounter_id"], "request_id", {"order_no": F.col("folded").cast("bigint")},
                              chunk_bits=chunk_bits, distinct=True)
        rows.append(placed.where("folded = 0").groupBy("encounter_id", "order_no")
                    .agg(F.count(F.lit(1)).cast("int").alias("amount")).withColumn("row_type", F.lit("segment")))
    together = rows[0]
    for more in rows[1:]:
        together = together.unionByName(more, allowMissingColumns=True)
    schema = pa.schema([(f.name, {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(),
                                  "boolean": pa.bool_(), "timestamp": pa.timestamp("us", "UTC")}
                        [f.dataType.simpleString()]) for f in together.sparkSession.createDataFrame([], FOLDED).schema])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arriving = (row for batch in batches for row in batch.to_pylist())
        out = ({"encounter_id": encounter, **row} for encounter, own in groupby(arriving, itemgetter("encounter_id"))
               for row in fold_encounter(list(own)))
        while part := list(islice(out, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_pylist(part, schema=schema)

    return materialize(together.repartition("encounter_id").sortWithinPartitions("encounter_id")
                       .mapInArrow(fold, FOLDED), "replay_fold")


def _stays_with_last_hitpoints(stays: DataFrame, hp_changes: DataFrame, chunk_bits: int) -> DataFrame:
    """Folded ``stays`` with the hit points that each ended with or has now (``last_hitpoints``)."""
    bounds = stays.select(*KEY, "open_rid", "close_rid", F.col("hitpoints").alias("start_hitpoints"))
    changes = (hp_changes.where(F.col("delta").isNotNull())
               .select(*KEY, "request_id", "delta")
               .join(bounds, KEY, "inner")
               .where((F.col("request_id") > F.col("open_rid"))
                      & (F.col("close_rid").isNull() | (F.col("request_id") < F.col("close_rid")))))
    last = (floored_running_values(changes, [*KEY, "open_rid"], "request_id", "delta",
                                   "start_hitpoints", chunk_bits=chunk_bits, distinct=True)
            .groupBy(*KEY, "open_rid").agg(F.max_by("value", "request_id").alias("_last")))
    return stays.join(last, [*KEY, "open_rid"], "left").withColumn("last_hitpoints", F.coalesce("_last", "hitpoints"))


def replay_encounters(folded: DataFrame, hp_changes: DataFrame, chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """What every encounter ends with after all of its requests.

    ``folded`` comes from ``fold_requests``. ``state`` tells the rows apart:
    ``available`` and ``active`` entities with their current values, ``saved``
    rows of the saved list that a load would restore, and one ``cursor`` row
    per encounter with its round and last actor (null if there is none).
    """
    open_stays = folded.where("row_type = 'stay' and close_rid is null")
    open_now = _stays_with_last_hitpoints(open_stays, hp_changes, chunk_bits).select(
        *KEY, F.col("last_hitpoints").alias("_current"))
    hp = F.when(F.col("state") == "active", F.col("_current")).otherwise(F.col("hitpoints"))
    return (folded.where("row_type = 'entity'").join(open_now, KEY, "left")
            .select(*KEY, "state", "name", "armor_class", hp.alias("hitpoints"), "initiative",
                    "is_current", "round_no"))


def control_outcomes(folded: DataFrame) -> DataFrame:
    """Whether each control request took effect, and how many entities it left available and active."""
    return folded.where("row_type = 'control'").select("request_id", "encounter_id", "op", "applied", "available",
                                                       "active")


def restart_losses(folded: DataFrame, hp_changes: DataFrame, chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """What each restart cost: the encounter just before it against just after it.

    ``folded`` must come from logs with ``restarts`` and ``turn_advances``. A
    participant is ``lost`` if only the stay that the restart ended has it,
    and ``returned`` if only the restored list has it. Restarts that changed
    nothing have a row of zeros; ``saved_at`` is null if there was no save.
    """
    stays = folded.where("row_type = 'stay'")
    ended = (_stays_with_last_hitpoints(stays.where("op = 'restart'"), hp_changes, chunk_bits)
             .select(*KEY, F.col("close_rid").alias("request_id"), F.col("last_hitpoints").alias("before")))
    began = stays.where("state = 'restart'").select(*KEY, F.col("open_rid").alias("request_id"),
                                                    F.col("hitpoints").alias("after"))
    restart = ["encounter_id", "request_id"]
    members = (ended.unionByName(began, allowMissingColumns=True).groupBy(*restart, "kind", "entity_id")
               .agg(F.max("before").alias("before"), F.max("after").alias("after")))
    counted = members.groupBy(*restart).agg(
        F.count("before").alias("active_before"), F.count("after").alias("active_after"),
        F.count_if(F.col("after").isNull()).alias("lost"), F.count_if(F.col("before").isNull()).alias("returned"),
        F.count_if(F.col("before") != F.col("after")).alias("changed_hitpoints"))
    restarts = folded.where("row_type = 'control' and op = 'restart'").select(
        *restart, "creatures_gone", (F.col("round_no") - 1).alias("rounds_lost"), F.col("restored_at").alias("saved_at"))
    counts = ["active_before", "active_after", "lost", "returned", "changed_hitpoints"]
    return (restarts.join(counted, restart, "left").na.fill(0, counts)
            .select("request_id", "encounter_id", *counts, "creatures_gone", "rounds_lost", "saved_at"))


def rosters_at_saves(folded: DataFrame) -> DataFrame:
    """The roster rows that each accepted save request stores."""
    return folded.where("row_type = 'stored'").select(
        "encounter_id", F.col("request_id").alias("save_request_id"), F.col("ts").alias("saved_at"), *KEY[1:],
        "name", "armor_class", "hitpoints")
