"""The board at past moments, and how the two sides stood as each turn began."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.hp_index import HitpointIndex
from ..plans.scan import DEFAULT_CHUNK_BITS, running_sums
from ..schemas import CHARACTER, CREATURE, KEY
from .board import BOARD_COLUMNS
from .hitpoints import STAY, stay_totals, stays_with_baseline, status_of

MOMENT = ["op", "request_id", "encounter_id"]


def boards_at(moments: DataFrame, stays: DataFrame, baseline: DataFrame, known: DataFrame,
              index: HitpointIndex) -> DataFrame:
    """The board of each moment's encounter just before its ``request_id``.

    ``moments`` holds distinct requests with an ``op``. A moment with nobody
    active has no rows.
    """
    present = (moments.join(stays_with_baseline(stays, baseline), "encounter_id")
               .where((F.col("enrol_request_id") < F.col("request_id"))
                      & (F.col("withdraw_request_id").isNull() | (F.col("withdraw_request_id") > F.col("request_id")))))
    order = Window.partitionBy(*MOMENT).orderBy(F.desc("initiative"), "enrol_request_id")
    placed = present.select("op", "request_id", *STAY, "initiative", "start_hitpoints",
                            F.row_number().over(order).cast("bigint").alias("pos"))
    return (index.at(placed).join(known.select(*KEY, "name", "armor_class"), KEY)
            .withColumn("status", status_of(F.col("hitpoints")))
            .select("op", "request_id", *BOARD_COLUMNS))


def battle_timeline(stays: DataFrame, baseline: DataFrame, history: DataFrame, attributed: DataFrame,
                    chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Who was standing, and with how many hit points per side, as each turn began.

    Every enrolment, change and withdrawal moves one participant from a value
    ``before`` to a value ``after`` (null outside the active list). The counts
    at a turn are running sums of those moves over the encounter.
    """
    none = F.lit(None).cast("bigint")
    started = stays_with_baseline(stays, baseline)
    left = F.coalesce("last_hitpoints", "start_hitpoints")
    moves = (started.select("encounter_id", F.col("enrol_request_id").alias("request_id"), "kind",
                            none.alias("before"), F.col("start_hitpoints").alias("after"))
             .unionByName(history.select("encounter_id", "request_id", "kind", F.col("previous").alias("before"),
                                         F.col("hitpoints").alias("after")))
             .unionByName(started.where("withdraw_request_id is not null").join(stay_totals(history), STAY, "left")
                          .select("encounter_id", F.col("withdraw_request_id").alias("request_id"), "kind",
                                  left.alias("before"), none.alias("after")))
             .unionByName(attributed.select("encounter_id", "request_id", "turn_no", "round_no"),
                          allowMissingColumns=True))

    def moved(kind: str, measure) -> F.Column:
        return F.when(F.col("kind") == kind, F.coalesce(measure(F.col("after")), F.lit(0))
                      - F.coalesce(measure(F.col("before")), F.lit(0))).otherwise(0).cast("bigint")

    measures = {}
    for kind in (CHARACTER, CREATURE):
        measures[f"{kind}s_up"] = moved(kind, lambda hp: (hp > 0).cast("bigint"))
        measures[f"{kind}s_down"] = moved(kind, lambda hp: (hp <= 0).cast("bigint"))
        measures[f"{kind}_hitpoints"] = moved(kind, lambda hp: F.greatest(hp, F.lit(0)))
    return (running_sums(moves, ["encounter_id"], "request_id", measures, chunk_bits=chunk_bits)
            .where("turn_no is not null")
            .select("request_id", "encounter_id", "turn_no", "round_no", "characters_up", "characters_down",
                    "creatures_up", "creatures_down", "character_hitpoints", "creature_hitpoints"))
