"""Value bounds and defaults of the entry forms, applied to request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INITIATIVE_RANGE = (1, 30)
ARMOR_RANGE = (1, 30)
# Defaults of the spawn form for fields left empty.
DEFAULT_ARMOR = 10
DEFAULT_HITPOINTS = 10
DEFAULT_AMOUNT = 1


def enrol_reject_reason(enrol: DataFrame):
    """Reason an enrolment is refused, or null: a missing id or bad initiative."""
    lo, hi = INITIATIVE_RANGE
    return (F.when(F.col("entity_id").isNull(), F.lit("missing_entity"))
            .when(F.col("initiative").isNull() | ~F.col("initiative").between(lo, hi),
                  F.lit("bad_initiative")))


def with_spawn_defaults(spawn: DataFrame) -> DataFrame:
    """Fill empty spawn fields with the form defaults; a null name is empty text."""
    return (spawn
            .withColumn("name", F.coalesce(F.col("name"), F.lit("")))
            .withColumn("armor_class", F.coalesce(F.col("armor_class"), F.lit(DEFAULT_ARMOR)))
            .withColumn("hitpoints", F.coalesce(F.col("hitpoints"),
                                                F.lit(DEFAULT_HITPOINTS).cast("bigint")))
            .withColumn("amount", F.coalesce(F.col("amount"), F.lit(DEFAULT_AMOUNT))))


def spawn_reject_reason():
    """Reason a (defaulted) spawn request is refused, or null."""
    lo, hi = ARMOR_RANGE
    return (F.when(~F.col("armor_class").between(lo, hi), F.lit("bad_armor"))
            .when(F.col("hitpoints") < 0, F.lit("bad_hitpoints"))
            .when(F.col("amount") < 1, F.lit("bad_amount")))


def validate_requests(enrol: DataFrame, spawn: DataFrame) -> DataFrame:
    """Check distinct enrolment and spawn requests; ``reason`` is null when accepted.

    Both inputs must already hold one row per request. Only values are
    checked, not whether the entity exists or is free.
    """
    e = enrol.select(F.lit("enrol").alias("request_type"), "request_id", "encounter_id",
                     enrol_reject_reason(enrol).alias("reason"))
    s = (with_spawn_defaults(spawn)
         .select(F.lit("spawn").alias("request_type"), "request_id", "encounter_id",
                 spawn_reject_reason().alias("reason")))
    return e.unionByName(s)


def accepted_spawns(spawn: DataFrame) -> DataFrame:
    """Defaulted spawn requests that pass the form bounds."""
    return with_spawn_defaults(spawn).where(spawn_reject_reason().isNull())
