"""Stored roster sheets: from text rows to typed rosters and quarantined rejects.

A sheet is all rows of one ``(encounter_id, kind, saved_at)``; the newest
sheet of an encounter and kind is its current roster. Numbers are parsed with
the sheet-number rule; rows with a bad id, armor or hit points are refused,
exact repeats collapse, and a key that still has differing rows is refused as
a whole. Ranges are not checked, so negative hit points load.

All windows are partitioned by ``(encounter_id, kind)`` or a superset of it, so
the planner needs a single shuffle for the whole parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import parse_number

ROSTER_COLUMNS = ["encounter_id", "kind", "entity_id", "name", "armor_class", "hitpoints",
                  "sheet_row"]
REJECT_COLUMNS = ["encounter_id", "kind", "sheet_row", "reason"]


def _values_struct() -> Column:
    return F.struct("name", "armor_class", "hitpoints")


def classify_sheet_rows(pool_rows: DataFrame, newest_only: bool = True) -> DataFrame:
    """Parse sheet rows and give each one a ``reason`` (null when accepted).

    With ``newest_only`` only the newest sheet per encounter and kind is kept;
    otherwise every sheet is parsed on its own. Accepted rows carry
    ``keep = true`` on exactly one row per surviving key (its smallest
    ``sheet_row``).
    """
    sheet = ["encounter_id", "kind", "saved_at"]
    rows = pool_rows
    if newest_only:
        per_kind = Window.partitionBy("encounter_id", "kind")
        rows = (rows.withColumn("_newest", F.max("saved_at").over(per_kind))
                .where(F.col("saved_at") == F.col("_newest")).drop("_newest"))
    parsed = rows.select(
        "encounter_id", "kind", "saved_at", "sheet_row", "name",
        parse_number(F.col("id"), "bigint").alias("entity_id"),
        parse_number(F.col("armor_class"), "int").alias("armor_class"),
        parse_number(F.col("hitpoints"), "bigint").alias("hitpoints"))
    reason = (F.when(F.col("entity_id").isNull() | (F.col("entity_id") < 1), F.lit("bad_id"))
              .when(F.col("armor_class").isNull(), F.lit("bad_armor"))
              .when(F.col("hitpoints").isNull(), F.lit("bad_hitpoints")))
    parsed = parsed.withColumn("reason", reason)
    # Among accepted rows of one key: differing values reject the key, exact
    # repeats collapse onto the smallest sheet_row.
    per_key = Window.partitionBy(*sheet, "entity_id", F.col("reason").isNull())
    first_of_key = per_key.orderBy("sheet_row")
    values = _values_struct()
    conflict = ~F.min(values).over(per_key).eqNullSafe(F.max(values).over(per_key))
    accepted = F.col("reason").isNull()
    return (parsed
            .withColumn("reason", F.when(accepted & conflict, F.lit("duplicate_key"))
                        .otherwise(F.col("reason")))
            .withColumn("keep", F.col("reason").isNull()
                        & (F.row_number().over(first_of_key) == 1)))


def load_rosters(pool_rows: DataFrame) -> DataFrame:
    """The current roster: one typed row per entity of the newest sheets."""
    return classify_sheet_rows(pool_rows).where("keep").select(*ROSTER_COLUMNS)


def roster_rejects(pool_rows: DataFrame) -> DataFrame:
    """Rows of the newest sheets that ``load_rosters`` refuses, with the reason."""
    return classify_sheet_rows(pool_rows).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def all_sheet_rosters(pool_rows: DataFrame) -> DataFrame:
    """Every stored sheet parsed like the current one, rejected rows dropped."""
    return (classify_sheet_rows(pool_rows, newest_only=False).where("keep")
            .select("encounter_id", "kind", "saved_at", *ROSTER_COLUMNS[2:]))
