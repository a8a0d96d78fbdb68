"""Loading, resetting and checkpointing whole encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import KEY
from ..sources.requests import distinct_requests


def last_control_op(control_requests: DataFrame) -> DataFrame:
    """Each encounter's latest control request (greatest ``request_id``)."""
    return (control_requests.groupBy("encounter_id")
            .agg(F.max_by("op", "request_id").alias("op")))


def chosen_encounters(control_requests: DataFrame, op: str) -> DataFrame:
    """Encounters whose latest control request is ``op``."""
    return last_control_op(control_requests).where(F.col("op") == op).select("encounter_id")


def restore_encounters(roster: DataFrame, restored: DataFrame,
                       control_requests: DataFrame) -> DataFrame:
    """Rebuild rosters and the active list of encounters whose last request is a load.

    Restored participants become active with their saved values; every other
    roster entity of the encounter is available. An entity in both is only
    active; saved participants missing from the roster stay active.
    """
    chosen = chosen_encounters(control_requests, "load")
    active = (restored.join(chosen, "encounter_id", "left_semi")
              .select(*KEY, F.lit("active").alias("state"), "name", "armor_class", "hitpoints",
                      "initiative", "is_current"))
    idle = (roster.join(chosen, "encounter_id", "left_semi")
            .join(active.select(*KEY), KEY, "left_anti")
            .select(*KEY, F.lit("available").alias("state"), "name", "armor_class", "hitpoints",
                    F.lit(None).cast("int").alias("initiative"), F.lit(False).alias("is_current")))
    return active.unionByName(idle)


def reset_encounters(roster: DataFrame, control_requests: DataFrame) -> DataFrame:
    """Stored rosters of encounters whose last request is a reset; nobody active."""
    chosen = chosen_encounters(control_requests, "reset")
    return (roster.join(chosen, "encounter_id", "left_semi")
            .select(*KEY, "name", "armor_class", "hitpoints"))


def reset_requests(control_requests: DataFrame) -> DataFrame:
    """Distinct reset requests (``encounter_id, ts``)."""
    return (distinct_requests(control_requests.where(F.col("op") == "reset"))
            .select("encounter_id", "ts"))
