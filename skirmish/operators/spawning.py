"""Creating creatures in bulk, the known entities and their baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import CREATURE
from .validation import accepted_spawns



def spawn_creatures(roster: DataFrame, spawn_requests: DataFrame) -> DataFrame:
    """Expand accepted spawn requests into creatures with consecutive new ids.

    ``spawn_requests`` holds one row per request. Per encounter, requests take
    ids in ascending ``request_id``: the first id follows the largest stored id
    of either kind (or is 1), and each request takes the next ``amount`` ids.
    The id offset of a request is an exclusive running sum of ``amount`` over
    the encounter's spawn requests, computed as a window, so ids are gapless
    without ``monotonically_increasing_id``. Names are numbered only when a
    request creates more than one creature.
    """
    spawns = accepted_spawns(spawn_requests)
    first_id = roster.groupBy("encounter_id").agg(F.max("entity_id").alias("_top"))
    earlier = (Window.partitionBy("encounter_id").orderBy("request_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    offset = F.coalesce(F.sum(F.col("amount").cast("bigint")).over(earlier), F.lit(0))
    numbered = (spawns.withColumn("_offset", offset)
                .join(first_id, "encounter_id", "left")
                .withColumn("_base", F.coalesce(F.col("_top"), F.lit(0)) + F.col("_offset"))
                .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("amount")))))
    name = F.when(F.col("amount") == 1, F.col("name")).otherwise(
        F.concat(F.col("name"), F.lit(" "), F.col("_i").cast("string")))
    return numbered.select(
        "encounter_id", (F.col("_base") + F.col("_i")).alias("entity_id"),
        F.lit(CREATURE).alias("kind"), name.alias("name"), "armor_class", "hitpoints",
        "request_id")


def known_entities(roster: DataFrame, spawned: DataFrame) -> DataFrame:
    """Stored and spawned entities; ``spawn_request_id`` is null for stored ones.

    Spawned ids start above every stored id of their encounter and never
    repeat, so the two sides are disjoint and a plain union is exact.
    """
    stored = roster.select("encounter_id", "kind", "entity_id", "name", "armor_class",
                           "hitpoints", F.lit(None).cast("bigint").alias("spawn_request_id"))
    created = spawned.select("encounter_id", "kind", "entity_id", "name", "armor_class",
                             "hitpoints", F.col("request_id").alias("spawn_request_id"))
    return stored.unionByName(created)


def latest_baseline(known: DataFrame) -> DataFrame:
    """The hit points each known entity returns to when it leaves the active list.

    Stored rows count as earliest and spawned rows follow in request order;
    since every key has exactly one record (see ``known_entities``) the
    winning record is that row.
    """
    return known.select(
        "encounter_id", "kind", "entity_id", "hitpoints",
        F.when(F.col("spawn_request_id").isNull(), F.lit("stored"))
        .otherwise(F.lit("spawned")).alias("source"),
        F.col("spawn_request_id").alias("request_id"))
