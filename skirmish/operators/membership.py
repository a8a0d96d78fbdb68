"""Replaying enrolments, withdrawals and deletions into stays.

Per known entity, its distinct enrol, withdraw and delete requests are taken
in ``request_id`` order. An entity is ``available``, ``active`` or
``deleted``: an accepted enrolment of an available entity opens a stay, a
withdrawal closes it, and deleting an available creature removes it for good.
Every other request changes nothing and gets a reason.

The replay needs no sequential fold. An enrolment always leaves the entity
active and a withdrawal always leaves it available (whether or not it changed
anything), so the state before a request is "active" exactly when the nearest
earlier enrol-or-withdraw request was an enrolment. A request sees a deleted
creature when an effective deletion precedes it. Effective enrolments and
withdrawals then strictly alternate, so a stay is an enrolment paired with
the first effective withdrawal after it.

The state before a request and the end of a stay are "nearest non-null value
before or after" scans per entity, which go through the chunked two-level scan
(``plans.scan.nearest_value``), so an entity with a huge share of the requests
is still split across tasks. An entity's first effective deletion is a plain
minimum. The joined requests and their states are written once, as several
branches read them. Duplicate deliveries are dropped by a grouping on the
entity key, which the join's partitioning already satisfies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.scan import DEFAULT_CHUNK_BITS, nearest_value
from ..schemas import CREATURE, KEY
from ..session import materialize
from .validation import enrol_reject_reason



def membership_requests(enrol: DataFrame, withdraw: DataFrame, delete: DataFrame) -> DataFrame:
    """The three logs as one event table keyed by entity (copies still present)."""
    e = enrol.select("encounter_id", "kind", "entity_id", "request_id", "ts",
                     F.lit("enrol").alias("op"), "initiative",
                     enrol_reject_reason(enrol).isNotNull().alias("invalid"))
    w = withdraw.select("encounter_id", "kind", "entity_id", "request_id", "ts",
                        F.lit("withdraw").alias("op"), F.lit(None).cast("int").alias("initiative"),
                        F.lit(False).alias("invalid"))
    d = delete.select("encounter_id", F.lit(CREATURE).alias("kind"), "entity_id", "request_id",
                      "ts", F.lit("delete").alias("op"), F.lit(None).cast("int").alias("initiative"),
                      F.lit(False).alias("invalid"))
    return e.unionByName(w).unionByName(d)


def replay_membership(known: DataFrame, enrol: DataFrame, withdraw: DataFrame,
                      delete: DataFrame, chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Every distinct membership request with ``reason`` (null when it took effect).

    ``known`` holds the known entities with ``spawn_request_id`` (null for
    stored ones). Columns: the request columns plus ``reason``.
    """
    events = membership_requests(enrol, withdraw, delete)
    entities = known.select(*KEY, "spawn_request_id", F.lit(True).alias("_known"))
    rows = events.join(entities, KEY, "left").dropDuplicates([*KEY, "op", "request_id"])

    pre_reason = (F.when(F.col("invalid"), F.lit("invalid"))
                  .when(F.col("_known").isNull(), F.lit("unknown_entity"))
                  .when(F.col("request_id") < F.coalesce(F.col("spawn_request_id"), F.lit(0)),
                        F.lit("not_yet_spawned")))
    columns = ["encounter_id", "kind", "entity_id", "request_id", "ts", "op", "initiative"]
    rows = materialize(rows.select(*columns, pre_reason.alias("reason")), "entity_requests")
    # Invalid, unknown and premature requests change nothing; only the others
    # (whose keys are never null) go through the scan.
    settled = rows.where(F.col("reason").isNotNull())
    live = rows.where(F.col("reason").isNull()).select(*columns)
    switch = F.when(F.col("op").isin("enrol", "withdraw"), F.col("op"))
    live = nearest_value(live, KEY, "request_id", switch, "_last_switch", chunk_bits=chunk_bits)
    active_before = F.coalesce(F.col("_last_switch") == "enrol", F.lit(False))
    live = materialize(live.select(*columns, active_before.alias("_active_before")), "entity_states")
    deleted = (live.where((F.col("op") == "delete") & ~F.col("_active_before"))
               .groupBy(*KEY).agg(F.min("request_id").alias("_deleted_at")))
    reason = (F.when(F.col("request_id") > F.col("_deleted_at"), F.lit("deleted"))
              .when((F.col("op") == "enrol") & F.col("_active_before"), F.lit("already_active"))
              .when((F.col("op") == "withdraw") & ~F.col("_active_before"), F.lit("not_active"))
              .when((F.col("op") == "delete") & F.col("_active_before"), F.lit("active")))
    return live.join(deleted, KEY, "left").select(*columns, reason.alias("reason")).unionByName(settled)


def membership_log(replayed: DataFrame, chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """One row per stay: its enrolment and, once closed, its withdrawal.

    Effective enrolments and withdrawals alternate, so a stay closes at the
    first effective withdrawal after its enrolment.
    """
    switches = replayed.where(F.col("reason").isNull() & F.col("op").isin("enrol", "withdraw"))
    closing = F.when(F.col("op") == "withdraw", F.struct(F.col("request_id").alias("rid"),
                                                         F.col("ts").alias("at")))
    return (nearest_value(switches, KEY, "request_id", closing, "_close", after=True,
                          chunk_bits=chunk_bits)
            .withColumn("withdraw_request_id", F.col("_close.rid"))
            .withColumn("withdraw_ts", F.col("_close.at"))
            .where(F.col("op") == "enrol")
            .select("encounter_id", "kind", "entity_id",
                    F.col("request_id").alias("enrol_request_id"),
                    F.col("ts").alias("enrol_ts"), "initiative",
                    "withdraw_request_id", "withdraw_ts"))


def membership_rejects(replayed: DataFrame) -> DataFrame:
    """Membership requests that changed nothing, with the first reason that applies."""
    return (replayed.where(F.col("reason").isNotNull())
            .select(F.col("op").alias("request_type"), "request_id", "encounter_id", "reason"))


def deletions(replayed: DataFrame) -> DataFrame:
    """Creatures removed for good, with the deletion that took effect."""
    return (replayed.where(F.col("reason").isNull() & (F.col("op") == "delete"))
            .select("encounter_id", "entity_id", "request_id"))


def open_stays(stays: DataFrame) -> DataFrame:
    """The final participants: stays without a closing withdrawal."""
    return stays.where(F.col("withdraw_request_id").isNull())


def available_entities(known: DataFrame, stays: DataFrame, deleted: DataFrame) -> DataFrame:
    """Known entities that end neither active nor deleted."""
    gone = deleted.select("encounter_id", F.lit(CREATURE).alias("kind"), "entity_id")
    return (known.join(open_stays(stays).select(*KEY), KEY, "left_anti")
            .join(gone, KEY, "left_anti"))


def emptied_by_withdrawal(stays: DataFrame) -> DataFrame:
    """For every closing withdrawal, whether it leaves its encounter empty.

    Each stay adds +1 at its enrolment and -1 at its withdrawal; the
    encounter is empty right after a withdrawal whose running total is 0.
    The running sum is over the encounter's membership changes only, which
    grow with enrolments, not with the large hit-point or turn logs.
    """
    plus = stays.select("encounter_id", F.col("enrol_request_id").alias("request_id"),
                        F.lit(1).alias("step"))
    minus = (stays.where(F.col("withdraw_request_id").isNotNull())
             .select("encounter_id", F.col("withdraw_request_id").alias("request_id"),
                     F.lit(-1).alias("step")))
    running = Window.partitionBy("encounter_id").orderBy("request_id").rowsBetween(
        Window.unboundedPreceding, 0)
    return (plus.unionByName(minus)
            .withColumn("members_after", F.sum("step").over(running))
            .where(F.col("step") == -1)
            .select("encounter_id", F.col("request_id").alias("withdraw_request_id"),
                    (F.col("members_after") == 0).alias("emptied")))
