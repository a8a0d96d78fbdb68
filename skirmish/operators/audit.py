"""Checking saved active lists against the requests made until they were saved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.scan import running_max
from ..schemas import KEY
from .hitpoints import STAY

SAVE = ["encounter_id", "saved_at"]


#: Times are ordered in half microseconds; a chunk of the scan is about nine minutes.
TIME_CHUNK_BITS = 30


def values_at(moments: DataFrame, history: DataFrame) -> DataFrame:
    """``moments`` (a stay and a ``saved_at``) with the hit points after the last request made by then.

    The changes of a stay are taken in the order of their times, and the value
    of the greatest request so far is carried along, so each change is read
    once, however many saves follow it. Null if there is no change by then.
    """
    half = F.unix_micros("ts") * 2
    rows = (history.select(*STAY, half.alias("at"), F.struct("request_id", "hitpoints").alias("change"))
            .unionByName(moments.select(*STAY, "saved_at", (F.unix_micros("saved_at") * 2 + 1).alias("at")),
                         allowMissingColumns=True))
    return (running_max(rows, STAY, "at", F.col("change"), "last", chunk_bits=TIME_CHUNK_BITS)
            .where(F.col("saved_at").isNotNull())
            .select("saved_at", *STAY, F.col("last.hitpoints").alias("last_hitpoints")))


def expected_lists(saves: DataFrame, stays: DataFrame, baseline: DataFrame, history: DataFrame) -> DataFrame:
    """Who was active at each save, with the initiative and hit points of that moment."""
    at = F.col("saved_at")
    present = (saves.join(stays, "encounter_id")
               .where((F.col("enrol_ts") <= at) & (F.col("withdraw_ts").isNull() | (F.col("withdraw_ts") > at)))
               .groupBy(*SAVE, *KEY[1:])
               .agg(F.max("enrol_request_id").alias("enrol_request_id"),
                    F.max_by("initiative", "enrol_request_id").alias("expected_initiative")))
    return (present.join(values_at(present, history), ["saved_at", *STAY], "left")
            .join(baseline.select(*KEY, F.col("hitpoints").alias("start_hitpoints")), KEY, "left")
            .select(*SAVE, *KEY[1:], "expected_initiative",
                    F.coalesce("last_hitpoints", "start_hitpoints").alias("expected_hitpoints")))


def audit_snapshots(snapshot_rows: DataFrame, restored: DataFrame, stays: DataFrame, baseline: DataFrame,
                    history: DataFrame) -> DataFrame:
    """Per save, how many participants are missing, unexpected or have other values than expected.

    ``restored`` holds the accepted participants of every save in
    ``snapshot_rows``; a save without any is audited too.
    """
    saves = snapshot_rows.select(*SAVE).distinct()
    expected = expected_lists(saves, stays, baseline, history).withColumn("is_expected", F.lit(True))
    listed = restored.select(*SAVE, *KEY[1:], "initiative", "hitpoints", F.lit(True).alias("is_saved"))
    both = listed.join(expected, [*SAVE, *KEY[1:]], "full")
    is_saved, is_expected = F.col("is_saved").isNotNull(), F.col("is_expected").isNotNull()
    counts = both.groupBy(*SAVE).agg(
        F.count_if(is_saved).alias("saved"), F.count_if(is_expected).alias("expected"),
        F.count_if(~is_saved).alias("missing"), F.count_if(~is_expected).alias("unexpected"),
        F.count_if(F.col("initiative") != F.col("expected_initiative")).alias("wrong_initiative"),
        F.count_if(F.col("hitpoints") != F.col("expected_hitpoints")).alias("wrong_hitpoints"))
    return saves.join(counts, SAVE, "left").na.fill(0)
