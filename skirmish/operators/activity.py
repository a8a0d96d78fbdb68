"""Request traffic: per encounter, session, hour and day, exact and approximate.

Most of these are aggregations over the deduplicated request table; Spark
computes them with map-side partial aggregation, so a busy encounter or
session reduces locally before anything is shuffled. The hourly counts read
the logs themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import seconds_between, utc_day, utc_hour_start
from ..schemas import REQUEST_LOGS
from ..sources.requests import distinct_requests

LATE_AFTER_SECONDS = 300
# Size of the distinct-session sketch (DataSketches HLL, 2^16 buckets): exact
# coupon counting while a day has few sessions, then a relative standard
# error of about 0.4%, so five deviations stay inside a 2% error.
SESSION_SKETCH_LG_K = 16
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _count_type(request_type: str):
    return F.sum(F.when(F.col("request_type") == request_type, 1).otherwise(0)).cast("bigint")


def encounter_activity(requests: DataFrame) -> DataFrame:
    """First and last request time and requests per type, per encounter."""
    counts = [_count_type(t).alias(f"n_{t}") for t in
              ("enrol", "withdraw", "spawn", "delete", "hp", "advance", "control")]
    return requests.groupBy("encounter_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), *counts)


def session_activity(requests: DataFrame) -> DataFrame:
    """Requests, encounters and time span of each client session."""
    return (requests.where(F.col("session_id").isNotNull())
            .groupBy("session_id").agg(
                F.count(F.lit(1)).alias("requests"),
                F.count_distinct("encounter_id").alias("encounters"),
                F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def hourly_activity(requests: DataFrame) -> DataFrame:
    """Requests per encounter and whole UTC hour of request time; copies of a request count once.

    Copies fall into the same encounter and hour, so they are dropped where
    the requests of that hour are counted, and each row moves only once.
    """
    hour = ["encounter_id", "window_start"]
    rows = requests.select("encounter_id", utc_hour_start(F.col("ts")).alias("window_start"), "request_type", "request_id")
    return (rows.repartition(*hour).distinct().groupBy(*hour).agg(
        F.count(F.lit(1)).alias("requests"), _count_type("hp").alias("hp_requests")))


def late_arrivals(requests: DataFrame) -> DataFrame:
    """Requests arriving more than five minutes after they were made, per log and day."""
    delay = seconds_between(F.col("ts"), F.col("received_at"))
    return (requests.withColumn("utc_day", utc_day(F.col("ts")))
            .groupBy("request_type", "utc_day").agg(
                F.count(F.lit(1)).alias("total"),
                F.sum(F.when(delay > LATE_AFTER_SECONDS, 1).otherwise(0)).cast("bigint")
                .alias("late"),
                F.max(delay).alias("max_delay_seconds")))


def top_encounters_daily(requests: DataFrame, top: int = 10) -> DataFrame:
    """Each day's busiest encounters, ties to the smaller encounter id.

    The rank filter becomes a per-partition group limit before the shuffle,
    so each day ships at most ``top`` rows per map task.
    """
    daily = (requests.withColumn("utc_day", utc_day(F.col("ts")))
             .groupBy("utc_day", "encounter_id").agg(F.count(F.lit(1)).alias("requests")))
    w = Window.partitionBy("utc_day").orderBy(F.col("requests").desc(), F.col("encounter_id"))
    return (daily.withColumn("rank_no", F.row_number().over(w))
            .where(F.col("rank_no") <= top)
            .select("utc_day", "rank_no", "encounter_id", "requests"))


def approx_distinct_sessions(logs: dict[str, DataFrame]) -> DataFrame:
    """Estimated distinct sessions per UTC day, from a mergeable sketch.

    Copies of a request carry the same session, so no deduplication is
    needed; each map task builds one sketch per day and the sketches merge
    after the shuffle, so no day's sessions are ever gathered in one place.
    """
    rows = None
    for name in REQUEST_LOGS:
        part = logs[name].select("ts", "session_id")
        rows = part if rows is None else rows.unionByName(part)
    return (rows.where(F.col("session_id").isNotNull())
            .groupBy(utc_day(F.col("ts")).alias("utc_day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("session_id", SESSION_SKETCH_LG_K))
                 .cast("double").alias("sessions")))


def approx_damage_quantiles(hp_changes: DataFrame) -> DataFrame:
    """Median and 95th percentile of damage per hit, per kind and UTC day."""
    hits = (distinct_requests(hp_changes.where(F.col("delta") < 0))
            .select("kind", utc_day(F.col("ts")).alias("utc_day"),
                    (-F.col("delta")).alias("damage")))
    q = F.percentile_approx("damage", [0.5, 0.95], QUANTILE_ACCURACY)
    return (hits.groupBy("kind", "utc_day")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("kind", "utc_day", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95")))
