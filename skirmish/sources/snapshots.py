"""Saved active lists: tagged ids, newest save per encounter, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.tagged_ids import tagged_kind_and_id

# The turn marker of a saved sheet.
TURN_MARKER = "➤"

RESTORED_COLUMNS = ["encounter_id", "saved_at", "kind", "entity_id", "name", "armor_class",
                    "hitpoints", "initiative", "row_pos", "pos", "is_current"]


def import_tagged_table(snapshot_rows: DataFrame) -> DataFrame:
    """Split every saved id into ``kind`` and ``entity_id`` (nulls when it fails)."""
    kind, entity_id = tagged_kind_and_id(F.col("id"))
    return snapshot_rows.select("encounter_id", "saved_at", "row_pos",
                                kind.alias("kind"), entity_id.alias("entity_id"))


def newest_saves(snapshot_rows: DataFrame) -> DataFrame:
    """Raw rows of each encounter's newest save (greatest ``saved_at``)."""
    per_encounter = Window.partitionBy("encounter_id")
    return (snapshot_rows.withColumn("_newest", F.max("saved_at").over(per_encounter))
            .where(F.col("saved_at") == F.col("_newest")).drop("_newest"))


def classify_saved_rows(snapshot_rows: DataFrame, newest_only: bool = True) -> DataFrame:
    """Rows of the newest saves (or of every save) with parsed keys and a ``reason``."""
    kind, entity_id = tagged_kind_and_id(F.col("id"))
    saves = newest_saves(snapshot_rows) if newest_only else snapshot_rows
    rows = saves.withColumn("kind", kind).withColumn("entity_id", entity_id)
    reason = (F.when(F.col("entity_id").isNull(), F.lit("bad_id"))
              .when(F.col("armor_class").isNull() | F.col("hitpoints").isNull()
                    | F.col("initiative").isNull(), F.lit("missing_value")))
    rows = rows.withColumn("reason", reason)
    per_key = Window.partitionBy("encounter_id", "saved_at", "kind", "entity_id",
                                 F.col("reason").isNull())
    repeated = F.count(F.lit(1)).over(per_key) > 1
    return rows.withColumn("reason", F.when(F.col("reason").isNull() & repeated,
                                            F.lit("duplicate_key")).otherwise(F.col("reason")))


def restore_snapshots(snapshot_rows: DataFrame, newest_only: bool = True) -> DataFrame:
    """Each encounter's newest save (or every save) as typed participants in saved order.

    ``pos`` numbers the kept rows of a save by ``row_pos``; ``is_current``
    marks the first kept row whose indicator holds the turn marker.
    """
    kept = classify_saved_rows(snapshot_rows, newest_only).where(F.col("reason").isNull())
    save = Window.partitionBy("encounter_id", "saved_at")
    order = save.orderBy("row_pos")
    marked = F.coalesce(F.col("indicator"), F.lit("")).contains(TURN_MARKER)
    first_marked = F.min(F.when(marked, F.col("row_pos"))).over(save)
    return (kept
            .withColumn("pos", F.row_number().over(order).cast("bigint"))
            .withColumn("is_current", F.coalesce(F.col("row_pos") == first_marked, F.lit(False)))
            .select(*RESTORED_COLUMNS))


def snapshot_rejects(snapshot_rows: DataFrame) -> DataFrame:
    """Rows of the newest saves that ``restore_snapshots`` refuses, with the reason."""
    return (classify_saved_rows(snapshot_rows).where(F.col("reason").isNotNull())
            .select("encounter_id", "row_pos", "reason"))
