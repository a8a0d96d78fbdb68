"""Roster and saved-list sheets as CSV files.

A roster sheet has the header ``ID, Name, Armor Class, Hitpoints``; a saved
active list adds ``Initiative`` and ``Indicator`` and tags creature ids with
a final ``C``. Readers turn such files into the ``pool_rows`` and
``snapshot_rows`` layouts, so they flow through the same parsing and
quarantine as stored sheets; writers produce the same layouts from typed
rosters and exported active lists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import parse_number

# Column headers of roster and saved-list sheets, in sheet order.
ROSTER_HEADER = ["ID", "Name", "Armor Class", "Hitpoints"]
SAVED_HEADER = ["ID", "Name", "Armor Class", "Hitpoints", "Initiative", "Indicator"]


def _text_schema(header: list[str]) -> T.StructType:
    return T.StructType([T.StructField(h, T.StringType()) for h in header])


def _with_row_numbers(df: DataFrame) -> DataFrame:
    """1-based row position within each file, in file order.

    The window is per file, and a sheet file is read as one split, in which
    ``monotonically_increasing_id`` follows the rows.
    """
    per_file = Window.partitionBy("_file").orderBy("_order")
    return (df.withColumn("_file", F.input_file_name())
            .withColumn("_order", F.monotonically_increasing_id())
            .withColumn("_row", F.row_number().over(per_file).cast("int")))


def read_roster_sheet(spark: SparkSession, path: str, encounter_id: int, kind: str,
                      saved_at: dt.datetime) -> DataFrame:
    """A roster sheet as ``pool_rows``: numbers stay text for ``load_rosters``."""
    raw = spark.read.schema(_text_schema(ROSTER_HEADER)).option("header", True).csv(path)
    return _with_row_numbers(raw).select(
        F.lit(encounter_id).cast("bigint").alias("encounter_id"), F.lit(kind).alias("kind"),
        F.lit(saved_at).cast("timestamp").alias("saved_at"), F.col("_row").alias("sheet_row"),
        F.col("ID").alias("id"), F.col("Name").alias("name"),
        F.col("Armor Class").alias("armor_class"), F.col("Hitpoints").alias("hitpoints"))


def read_saved_sheet(spark: SparkSession, path: str, encounter_id: int,
                     saved_at: dt.datetime) -> DataFrame:
    """A saved active list as ``snapshot_rows``; unparsable numbers become null."""
    raw = spark.read.schema(_text_schema(SAVED_HEADER)).option("header", True).csv(path)
    return _with_row_numbers(raw).select(
        F.lit(encounter_id).cast("bigint").alias("encounter_id"),
        F.lit(saved_at).cast("timestamp").alias("saved_at"), F.col("_row").alias("row_pos"),
        F.col("ID").alias("id"), F.col("Name").alias("name"),
        parse_number(F.col("Armor Class"), "int").alias("armor_class"),
        parse_number(F.col("Hitpoints"), "bigint").alias("hitpoints"),
        parse_number(F.col("Initiative"), "int").alias("initiative"),
        F.coalesce(F.col("Indicator"), F.lit("")).alias("indicator"))


def write_roster_sheets(roster: DataFrame, path: str) -> None:
    """Write typed rosters as sheets, one folder per encounter and kind, in id order."""
    (roster.repartition("encounter_id", "kind")
     .sortWithinPartitions("encounter_id", "kind", "entity_id")
     .select("encounter_id", "kind", F.col("entity_id").cast("string").alias("ID"),
             F.col("name").alias("Name"), F.col("armor_class").alias("Armor Class"),
             F.col("hitpoints").alias("Hitpoints"))
     .write.mode("overwrite").option("header", True).partitionBy("encounter_id", "kind")
     .csv(path))


def write_saved_sheets(exported: DataFrame, path: str) -> None:
    """Write exported active lists as saved sheets, one folder per encounter, in turn order."""
    (exported.repartition("encounter_id").sortWithinPartitions("encounter_id", "row_pos")
     .select("encounter_id", F.col("id").alias("ID"), F.col("name").alias("Name"),
             F.col("armor_class").alias("Armor Class"), F.col("hitpoints").alias("Hitpoints"),
             F.col("initiative").alias("Initiative"), F.col("indicator").alias("Indicator"))
     .write.mode("overwrite").option("header", True).partitionBy("encounter_id").csv(path))
