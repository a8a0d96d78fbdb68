"""Keeping a stored board of every encounter current, one run after another."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.board import BOARD_COLUMNS
from ..session import materialize
from ..sources.stores import VersionedStore
from ..sources.tables import Inputs
from ..streaming.sinks import BATCH, BatchLog
from .model import EncounterModel

BOARD_LOGS = ["spawn_requests", "enrol_requests", "withdraw_requests", "delete_requests", "hp_changes"]
BOARD_STORE_SCHEMA = T.StructType([
    T.StructField("encounter_id", T.LongType()), T.StructField("pos", T.LongType()),
    T.StructField("kind", T.StringType()), T.StructField("entity_id", T.LongType()),
    T.StructField("name", T.StringType()), T.StructField("armor_class", T.IntegerType()),
    T.StructField("initiative", T.IntegerType()), T.StructField("hitpoints", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("updated_run", T.IntegerType())])

CHANGE_SCHEMA = T.StructType([T.StructField("change", T.StringType()), *BOARD_STORE_SCHEMA.fields[:-1]])


def _new_requests(log: DataFrame, since: datetime | None) -> DataFrame:
    """Encounters of the requests that first arrived at ``since`` or later."""
    if since is None:
        return log.select("encounter_id")
    arrived = F.col("received_at") >= F.lit(since)
    # Only requests from the first new id on can have come before, so the bulk of the log needs no comparing.
    first = log.where(arrived).agg(F.min("request_id")).scalar()
    earlier = log.where(~arrived).where(F.col("request_id") >= first).select("request_id")
    return log.where(arrived).join(earlier, "request_id", "left_anti").select("encounter_id")


def update_board(store: VersionedStore, data_dir: str, run: int, since: datetime | None,
                 until: datetime | None) -> None:
    """Write version ``run`` of the board with the requests received from ``since`` until before ``until``.

    Only encounters with a new request are worked out again, from all their
    requests so far, so that late ones count in their place; the rows of all
    others are kept. A run that the store already holds changes nothing.
    """
    if run in store.versions():
        return
    spark, inputs = store.spark, Inputs(store.spark, data_dir)
    logs = {name: inputs.table(name) if until is None else inputs.table(name).where(F.col("received_at") < F.lit(until))
            for name in BOARD_LOGS}
    touched = materialize(reduce(DataFrame.union, [_new_requests(log, since) for log in logs.values()]).distinct(),
                          "touched_encounters")
    own = {name: table.join(touched, "encounter_id", "left_semi")
           for name, table in {**logs, "pool_rows": inputs.pool_rows}.items()}
    board = EncounterModel(spark, data_dir, inputs=Inputs(spark, data_dir, own)).board
    kept = store.read().join(touched, "encounter_id", "left_anti")
    store.write(kept.unionByName(board.withColumn("updated_run", F.lit(run))), version=run)


def publish_changes(store: VersionedStore, feed: BatchLog, run: int) -> None:
    """Write what run ``run`` changed on the board to the feed: rows to delete and rows to insert.

    Taking the deletes out of the version before the run and adding the
    inserts gives the run's version. Only encounters that the run worked out
    again are compared, and those with the same board as before have no rows.
    Publishing a run again replaces its rows by equal ones.
    """
    now = store.read(run)
    untouched = now.where(F.col("updated_run") < run).select("encounter_id").distinct()
    rows = (now.where(F.col("updated_run") == run).withColumn("side", F.lit(1))
            .unionByName(store.read(run - 1).join(untouched, "encounter_id", "left_anti").withColumn("side", F.lit(-1))))
    differing = rows.groupBy(*BOARD_COLUMNS).agg(F.sum("side").alias("side")).where("side <> 0")
    feed.write(differing.withColumn("change", F.when(F.col("side") > 0, "insert").otherwise("delete")), run)


def read_changes(feed: BatchLog) -> DataFrame:
    """Every published change with the ``run`` that made it."""
    return feed.read().select(F.col(BATCH).cast("int").alias("run"), *CHANGE_SCHEMA.fieldNames())
