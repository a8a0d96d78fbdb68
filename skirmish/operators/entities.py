"""Entity views derived from the membership replay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import CREATURE, KEY


def enroll(stays: DataFrame, known: DataFrame, baseline: DataFrame) -> DataFrame:
    """The participant row each successful enrolment adds to the active list."""
    return (stays.join(known.select(*KEY, "name", "armor_class"), KEY, "inner")
            .join(baseline.select(*KEY, "hitpoints"), KEY, "inner")
            .select(*KEY, F.col("enrol_request_id").alias("entry_seq"), "name", "armor_class",
                    "hitpoints", "initiative"))


def withdraw(stays: DataFrame, baseline: DataFrame, totals: DataFrame,
             emptied: DataFrame) -> DataFrame:
    """Closed stays: value before leaving, value restored, and whether it emptied the encounter.

    ``totals`` holds each stay's last value (``last_hitpoints``); ``emptied``
    flags withdrawals after which the encounter has nobody left.
    """
    closed = stays.where(F.col("withdraw_request_id").isNotNull())
    stay = [*KEY, "enrol_request_id"]
    base = F.col("hitpoints")
    return (closed.join(baseline.select(*KEY, "hitpoints"), KEY, "inner")
            .join(totals.select(*stay, "last_hitpoints"), stay, "left")
            .join(emptied, ["encounter_id", "withdraw_request_id"], "inner")
            .select(*KEY, "withdraw_request_id",
                    F.coalesce(F.col("last_hitpoints"), base).alias("hitpoints_before"),
                    base.alias("hitpoints_after"), "emptied"))


def delete_creatures(deleted: DataFrame) -> DataFrame:
    """Creatures deleted for good, with the deletion that took effect."""
    return deleted.select("encounter_id", "entity_id", "request_id")


def available_roster(available: DataFrame) -> DataFrame:
    """Entities free to enrol, with their baseline hit points.

    A known entity's own hit points are its baseline: stored rows and spawned
    rows are its only records.
    """
    return available.select(*KEY, "name", "armor_class", "hitpoints")


def union_entities(available: DataFrame, participants: DataFrame) -> DataFrame:
    """Bag union of the keys of available and active entities."""
    return available.select(*KEY).unionByName(participants.select(*KEY))


def encounter_ids(tables: list[DataFrame]) -> DataFrame:
    """Distinct encounter ids present in any of ``tables``.

    Each table is reduced to its distinct ids before the union, so the final
    distinct shuffles at most one row per id and table.
    """
    parts = [t.select("encounter_id").distinct() for t in tables]
    return reduce(DataFrame.unionByName, parts).distinct()


def encounter_size(encounters: DataFrame, participants: DataFrame) -> DataFrame:
    """Participants per encounter, zero included, and whether it is empty."""
    counts = participants.groupBy("encounter_id").agg(F.count(F.lit(1)).alias("_n"))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return (encounters.join(counts, "encounter_id", "left")
            .select("encounter_id", n.alias("participants"), (n == 0).alias("is_empty")))


def idle_encounters(sizes: DataFrame) -> DataFrame:
    """Encounters with nobody active."""
    return sizes.where("is_empty").select("encounter_id")


def next_entity_id(encounters: DataFrame, known: DataFrame, deleted: DataFrame) -> DataFrame:
    """The id the next new creature of each encounter would receive."""
    gone = deleted.select("encounter_id", F.lit(CREATURE).alias("kind"), "entity_id")
    live = known.select(*KEY).join(gone, KEY, "left_anti")
    top = live.groupBy("encounter_id").agg(F.max("entity_id").alias("_top"))
    return (encounters.join(top, "encounter_id", "left")
            .select("encounter_id", (F.coalesce(F.col("_top"), F.lit(0)) + 1).alias("next_id")))
