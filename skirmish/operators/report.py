"""What each participant did and suffered over all of its stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.scan import DEFAULT_CHUNK_BITS, nearest_value, running_sums
from ..schemas import KEY
from .hitpoints import damage_sums

ACTOR = ["encounter_id", "actor_kind", "actor_id"]


def emptying_withdrawals(stays: DataFrame, chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """``encounter_id, request_id`` of the withdrawals that left nobody active."""
    steps = (stays.select("encounter_id", F.col("enrol_request_id").alias("request_id"), F.lit(1).alias("step"))
             .unionByName(stays.where(F.col("withdraw_request_id").isNotNull())
                          .select("encounter_id", F.col("withdraw_request_id").alias("request_id"),
                                  F.lit(-1).alias("step"))))
    counted = running_sums(steps, ["encounter_id"], "request_id", {"members": F.col("step")}, chunk_bits=chunk_bits)
    return counted.where("members = 0").select("encounter_id", "request_id")


def changes_with_actor(stays: DataFrame, attributed: DataFrame, history: DataFrame,
                       chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Hit-point changes with the participant in whose turn they fell, if any.

    The turn is that of the latest earlier advance, and ends when a
    withdrawal leaves nobody active.
    """
    turn = F.struct(F.col("kind").alias("actor_kind"), F.col("entity_id").alias("actor_id"))
    nobody = F.struct(F.lit(None).cast("string").alias("actor_kind"), F.lit(None).cast("bigint").alias("actor_id"))
    marks = (attributed.select("encounter_id", "request_id", turn.alias("turn"))
             .unionByName(emptying_withdrawals(stays, chunk_bits).withColumn("turn", nobody)))
    rows = (history.select("encounter_id", "request_id", "delta", "previous", "hitpoints")
            .unionByName(marks, allowMissingColumns=True))
    placed = nearest_value(rows, ["encounter_id"], "request_id", F.col("turn"), "during", chunk_bits=chunk_bits)
    return placed.where(F.col("turn").isNull()).select("encounter_id", "during.*", "delta", "previous", "hitpoints")


def participant_report(stays: DataFrame, attributed: DataFrame, history: DataFrame,
                       chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Turns taken, what happened during them, and damage, healing and knockdowns suffered."""
    turns = attributed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("turns"))
    during = changes_with_actor(stays, attributed, history, chunk_bits).where(F.col("actor_id").isNotNull())
    caused = damage_sums(during, ACTOR).select(
        F.col("encounter_id"), F.col("actor_kind").alias("kind"), F.col("actor_id").alias("entity_id"),
        F.col("damage_applied").alias("turn_damage"), F.col("healing").alias("turn_healing"),
        F.col("downs").alias("turn_knockouts"))
    suffered = damage_sums(history, KEY).select(
        *KEY, F.col("damage_applied").alias("damage_taken"), F.col("healing").alias("healing_received"),
        F.col("downs").alias("times_down"))
    return (stays.select(*KEY).distinct().join(turns, KEY, "left").join(caused, KEY, "left")
            .join(suffered, KEY, "left").na.fill(0))
