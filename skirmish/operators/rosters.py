"""Views over the typed rosters: names, filters, orders, summaries, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import name_key
from ..schemas import KEY
from ..sources.rosters import ROSTER_COLUMNS, all_sheet_rosters


def list_names(roster: DataFrame) -> DataFrame:
    """Names on every roster, repeats and nulls kept, exactly as stored."""
    return roster.select("encounter_id", "kind", "name")


def filter_by_name(roster: DataFrame, name: str | None = "Tharvel") -> DataFrame:
    """Rows whose name equals ``name`` exactly; ``None`` selects every row."""
    if name is None:
        return roster
    return roster.where(F.col("name") == F.lit(name))


def lookup_entities(roster: DataFrame, hp_changes: DataFrame) -> DataFrame:
    """Roster rows of entities named by at least one hit-point change.

    The change keys are made distinct first (partial aggregation), so the
    semi-join shuffles one row per key rather than every change.
    """
    named = hp_changes.select(*KEY).distinct()
    return roster.join(named, KEY, "left_semi").select(*ROSTER_COLUMNS)


def sort_by_id(available: DataFrame) -> DataFrame:
    """Rank of each available entity by id within its encounter and kind."""
    w = Window.partitionBy("encounter_id", "kind").orderBy("entity_id")
    return available.select(*KEY, F.row_number().over(w).cast("bigint").alias("rank_no"))


def sort_by_name(available: DataFrame) -> DataFrame:
    """Rank by lower-cased name (code point order, nulls first), then id."""
    w = (Window.partitionBy("encounter_id", "kind")
         .orderBy(F.lower(F.col("name")).asc_nulls_first(), F.col("entity_id")))
    return available.select(*KEY, F.row_number().over(w).cast("bigint").alias("rank_no"))


def roster_summary(roster: DataFrame) -> DataFrame:
    """Size, total hit points and armor spread per encounter and kind."""
    return roster.groupBy("encounter_id", "kind").agg(
        F.count(F.lit(1)).alias("entities"),
        F.sum("hitpoints").alias("total_hitpoints"),
        F.min("armor_class").alias("min_armor"),
        F.max("armor_class").alias("max_armor"),
        F.avg("armor_class").alias("avg_armor"))


def roster_name_collisions(roster: DataFrame) -> DataFrame:
    """Name keys shared by two or more entities of one roster."""
    keyed = (roster.where(F.col("name").isNotNull())
             .withColumn("name_key", name_key(F.col("name")))
             .where(F.col("name_key") != ""))
    return (keyed.groupBy("encounter_id", "kind", "name_key")
            .agg(F.count(F.lit(1)).alias("entities"),
                 F.min("entity_id").alias("first_entity_id"))
            .where(F.col("entities") >= 2))


def roster_drift(pool_rows: DataFrame) -> DataFrame:
    """Entities added, removed or changed between consecutive sheets.

    Every stored sheet is parsed like the current one, rejected rows dropped;
    a sheet whose rows are all rejected still counts as a (empty) sheet.
    Each sheet learns its
    successor from a window over the list of sheets (one row per sheet), and
    its rows are re-labelled with that successor; a full outer join on
    ``(encounter_id, kind, saved_at, entity_id)`` then compares each sheet
    with the one before it.
    """
    pair = ["encounter_id", "kind"]
    sheets = all_sheet_rosters(pool_rows)
    listing = pool_rows.select(*pair, "saved_at").distinct()
    w = Window.partitionBy(*pair).orderBy("saved_at")
    listing = (listing.withColumn("_prev", F.lag("saved_at").over(w))
               .withColumn("_next", F.lead("saved_at").over(w)))
    later = (sheets.join(listing.where(F.col("_prev").isNotNull()).select(*pair, "saved_at"),
                         [*pair, "saved_at"], "left_semi")
             .select(*pair, "saved_at", "entity_id",
                     F.struct("name", "armor_class", "hitpoints").alias("_new")))
    earlier = (sheets.join(listing.where(F.col("_next").isNotNull()), [*pair, "saved_at"], "inner")
               .select(*pair, F.col("_next").alias("saved_at"), "entity_id",
                       F.struct("name", "armor_class", "hitpoints").alias("_old")))
    change = (F.when(F.col("_old").isNull(), F.lit("added"))
              .when(F.col("_new").isNull(), F.lit("removed"))
              .when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("changed")))
    return (later.join(earlier, [*pair, "saved_at", "entity_id"], "full")
            .withColumn("change", change).where(F.col("change").isNotNull())
            .select(*pair, "saved_at", "entity_id", "change"))
