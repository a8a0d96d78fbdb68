"""The complete state of encounters, as a table that play can resume from.

The state after a long request log is kept as the shortest log that leads to
it: the known entities as a roster, one enrolment for each participant, one
hit-point change that takes its baseline to its current value, one deletion
for each deleted creature, and the turn cursor. Play resumes by putting these
few requests in front of the new ones, so the same operators serve a first
run and a resumed one, and no request that the state covers is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.hitpoints import STAY
from ..operators.turns import CURSOR_COLUMNS
from ..schemas import KEY, TABLES
from ..sources.stores import VersionedStore
from ..sources.tables import Inputs
from .model import EncounterModel

ROSTER = [*KEY, "name", "armor_class", "hitpoints"]

# ``op`` tells the rows apart: ``enrol`` for participants, ``delete`` for deleted creatures, ``cursor``
# for the turns of an encounter that somebody took part in, and null for available entities.
STATE_SCHEMA = T.StructType([
    T.StructField("encounter_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("entity_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("armor_class", T.IntegerType()), T.StructField("hitpoints", T.LongType()),
    T.StructField("op", T.StringType()), T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("initiative", T.IntegerType()),
    T.StructField("change_request_id", T.LongType()), T.StructField("change_ts", T.TimestampType()),
    T.StructField("delta", T.LongType()), T.StructField("turn_no", T.LongType()),
    T.StructField("round_no", T.LongType())])


def _complete(rows: DataFrame) -> DataFrame:
    """``rows`` with every column of a state table."""
    missing = {f.name: F.lit(None).cast(f.dataType) for f in STATE_SCHEMA.fields if f.name not in rows.columns}
    return rows.withColumns(missing).select(*STATE_SCHEMA.fieldNames()) if missing else rows


def state_store(spark: SparkSession, path: str) -> VersionedStore:
    """Store of encounter states; a version holds the state of all encounters at one time."""
    return VersionedStore(spark, path, STATE_SCHEMA)


def first_state(roster: DataFrame) -> DataFrame:
    """The state of encounters that have a roster and no requests yet."""
    return _complete(roster.select(*ROSTER))


def reset_states(state: DataFrame, roster: DataFrame, encounters: DataFrame) -> DataFrame:
    """``state`` with the named encounters back at their stored rosters, without participants, cursor or round."""
    return (state.join(encounters, "encounter_id", "left_anti")
            .unionByName(first_state(roster.join(encounters, "encounter_id", "left_semi"))))


def state_of(model: EncounterModel) -> DataFrame:
    """The state that all requests of ``model`` lead to."""
    active = model.participants.select(*KEY, F.lit("enrol").alias("op"), F.col("enrol_request_id").alias("request_id"),
                                       F.col("enrol_ts").alias("ts"), "initiative")
    deleted = (model.replayed.where("reason is null and op = 'delete'")
               .select(*KEY, "op", "request_id", "ts", F.lit(None).cast("int").alias("initiative")))
    changed = (model.endings.join(model.participants, STAY, "left_semi")
               .select(*KEY, F.col("request_id").alias("change_request_id"), F.col("ts").alias("change_ts"),
                       F.col("last_hitpoints").alias("current")))
    entities = (model.known.select(*ROSTER).join(active.unionByName(deleted), KEY, "left").join(changed, KEY, "left")
                .withColumn("delta", F.col("current") - F.col("hitpoints")))
    cursors = (model.cursors.join(model.played, "encounter_id", "left_semi")
               .withColumnRenamed("enrol_request_id", "request_id").withColumn("op", F.lit("cursor")))
    return _complete(entities).unionByName(_complete(cursors))


def resume(spark: SparkSession, state: DataFrame, requests: dict[str, DataFrame]) -> EncounterModel:
    """The encounter model that continues from ``state`` with new ``requests``.

    ``requests`` holds request logs by name; absent ones are empty. Every
    request must have a greater id than those the state covers.
    """
    cursor = F.col("op").eqNullSafe("cursor")
    seeds = {"enrol_requests": state.where("op = 'enrol'").select(*KEY, "request_id", "ts", "initiative"),
             "delete_requests": state.where("op = 'delete'").select("encounter_id", "entity_id", "request_id", "ts"),
             "hp_changes": state.where("change_request_id is not null").select(
                 *KEY, F.col("change_request_id").alias("request_id"), F.col("change_ts").alias("ts"), "delta")}
    logs = {}
    for name in ("enrol_requests", "withdraw_requests", "spawn_requests", "delete_requests", "hp_changes",
                 "turn_advances"):
        log = requests.get(name, spark.createDataFrame([], TABLES[name]))
        logs[name] = log.unionByName(seeds[name], allowMissingColumns=True) if name in seeds else log
    cursors = state.where(cursor).withColumnRenamed("request_id", "enrol_request_id").select(*CURSOR_COLUMNS)
    roster = state.where(~cursor).select(*ROSTER)
    return EncounterModel(spark, "", inputs=Inputs(spark, "", logs), roster=roster, cursors=cursors)
