"""The encounter board and its export in the saved-sheet layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.tagged_ids import tagged_id
from ..schemas import KEY
from ..sources.snapshots import TURN_MARKER

BOARD_COLUMNS = ["encounter_id", "pos", "kind", "entity_id", "name", "armor_class",
                 "initiative", "hitpoints", "status"]


def encounter_board(order: DataFrame, known: DataFrame, final_hp: DataFrame) -> DataFrame:
    """Participants in turn order with name, armor, hit points and status."""
    return (order.join(known.select(*KEY, "name", "armor_class"), KEY, "inner")
            .join(final_hp.select(*KEY, "hitpoints", "status"), KEY, "inner")
            .select(*BOARD_COLUMNS))


def export_tagged_table(board: DataFrame, last_actor: DataFrame) -> DataFrame:
    """The board in the saved-sheet layout with tagged ids and the turn marker.

    The marker goes to the actor of the encounter's last attributed turn if
    it is still on the board; at most one row per encounter is marked.
    """
    marked = last_actor.select(*KEY, F.lit(True).alias("_marked"))
    return (board.join(marked, KEY, "left")
            .select("encounter_id", F.col("pos").cast("int").alias("row_pos"),
                    tagged_id(F.col("kind"), F.col("entity_id")).alias("id"),
                    "name", "armor_class", "hitpoints", "initiative",
                    F.when(F.col("_marked"), F.lit(TURN_MARKER)).otherwise(F.lit(""))
                    .alias("indicator")))
