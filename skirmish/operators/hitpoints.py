"""Hit points: changes applied with a floor at zero, per stay or per save.

A negative change gives ``max(0, value + delta)``, any other gives ``value +
delta``; there is no ceiling and a participant at 0 can be healed. Order
matters (from 10, -15 then +4 gives 4, while flooring only the total gives
0), so changes are applied in ``request_id`` order with the closed form in
``plans.scan.floored_running_values`` instead of a per-row fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.scan import DEFAULT_CHUNK_BITS, floored_final_values, floored_running_values, nearest_value
from ..schemas import KEY

STAY = [*KEY, "enrol_request_id"]
HISTORY_COLUMNS = ["request_id", "encounter_id", "kind", "entity_id", "ts", "delta", "previous",
                   "hitpoints"]


def status_of(hitpoints) -> F.Column:
    """``alive`` above 0, else ``down``."""
    return F.when(hitpoints > 0, F.lit("alive")).otherwise(F.lit("down"))


def stays_with_baseline(stays: DataFrame, baseline: DataFrame) -> DataFrame:
    """Stays with the hit points they start from (the entity's baseline)."""
    return stays.join(baseline.select(*KEY, F.col("hitpoints").alias("start_hitpoints")),
                      KEY, "inner")


def changes_of_stays(stays: DataFrame, hp_changes: DataFrame) -> DataFrame:
    """The changes that each stay takes, with the columns of both; copies are still present.

    A stay takes the changes of its key with a non-null delta made after its
    enrolment and, if closed, before its withdrawal. The interval condition is
    a filter on the equi-join by entity key; each key has only a handful of
    stays, so the join does not multiply rows.
    """
    changes = hp_changes.where(F.col("delta").isNotNull()).select(*KEY, "request_id", "ts", "delta")
    return changes.join(stays, KEY, "inner").where(
        (F.col("request_id") > F.col("enrol_request_id"))
        & (F.col("withdraw_request_id").isNull()
           | (F.col("request_id") < F.col("withdraw_request_id"))))


def _changes_from_baseline(stays: DataFrame, baseline: DataFrame, hp_changes: DataFrame) -> DataFrame:
    starts = stays_with_baseline(stays, baseline).select(*STAY, "withdraw_request_id", "start_hitpoints")
    return changes_of_stays(starts, hp_changes)


def hp_history(stays: DataFrame, baseline: DataFrame, hp_changes: DataFrame,
               chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Hit points after every applied change, one row per change.

    Copies of a change count once. Keeps ``enrol_request_id`` so results can
    be grouped per stay.
    """
    inside = _changes_from_baseline(stays, baseline, hp_changes)
    applied = floored_running_values(inside, STAY, "request_id", "delta", "start_hitpoints",
                                     chunk_bits=chunk_bits, distinct=True)
    return applied.select(*HISTORY_COLUMNS[:6], "previous", F.col("value").alias("hitpoints"),
                          "enrol_request_id")


def hitpoints_at(moments: DataFrame, stays: DataFrame, baseline: DataFrame, history: DataFrame,
                 chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """``moments`` (an entity, a ``request_id`` and more) with the ``hitpoints`` of that moment.

    For an entity that is active then: the value after its last earlier
    change, or its baseline if its stay has none yet. One pass in request
    order over enrolments, changes and moments answers all of them.
    """
    own = [c for c in moments.columns if c not in (*KEY, "request_id")]
    asked = moments.select(*KEY, "request_id", F.struct(F.lit(True).alias("asked"), *own).alias("_moment"))
    entered = stays_with_baseline(stays, baseline).select(
        *KEY, F.col("enrol_request_id").alias("request_id"), F.col("start_hitpoints").alias("_value"))
    changed = history.select(*KEY, "request_id", F.col("hitpoints").alias("_value"))
    rows = entered.unionByName(changed).unionByName(asked, allowMissingColumns=True)
    return (nearest_value(rows, KEY, "request_id", F.col("_value"), "hitpoints", chunk_bits=chunk_bits)
            .where("_moment is not null").select(*KEY, "request_id", *[f"_moment.{c}" for c in own], "hitpoints"))


def stay_endings(stays: DataFrame, baseline: DataFrame, hp_changes: DataFrame,
                 chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """``stay_totals`` straight from the changes, with ``request_id`` and ``ts`` of the last one.

    For those who ask only where a stay ended: it needs no history.
    """
    inside = _changes_from_baseline(stays, baseline, hp_changes)
    return floored_final_values(inside, STAY, "request_id", "delta", "start_hitpoints", last=["ts"],
                                chunk_bits=chunk_bits).withColumnRenamed("value", "last_hitpoints")


def stay_totals(history: DataFrame) -> DataFrame:
    """Last value and number of changes of each stay that has changes."""
    return history.groupBy(*STAY).agg(
        F.max_by("hitpoints", "request_id").alias("last_hitpoints"),
        F.count(F.lit(1)).alias("changes"))


def final_hitpoints(participants: DataFrame, baseline: DataFrame,
                    totals: DataFrame) -> DataFrame:
    """Current hit points of each final participant and whether it stands.

    The last value of its open stay (from ``stay_totals`` or
    ``stay_endings``), or its baseline when that stay has no change.
    """
    open_ = stays_with_baseline(participants, baseline).select(*STAY, "start_hitpoints")
    hp = F.coalesce(F.col("last_hitpoints"), F.col("start_hitpoints"))
    return (open_.join(totals.select(*STAY, "last_hitpoints", "changes"), STAY, "left")
            .select(*KEY, hp.alias("hitpoints"),
                    F.coalesce(F.col("changes"), F.lit(0)).alias("changes"),
                    status_of(hp).alias("status")))


def damage_sums(history: DataFrame, by: list[str]) -> DataFrame:
    """Damage asked for and landed, healing and knockdowns of the changes, grouped by ``by``."""
    delta, prev, hp = F.col("delta"), F.col("previous"), F.col("hitpoints")
    return history.groupBy(*by).agg(
        F.sum(F.when(delta < 0, -delta).otherwise(0)).alias("damage_requested"),
        F.sum(F.when(hp < prev, prev - hp).otherwise(0)).alias("damage_applied"),
        F.sum(F.when(delta > 0, delta).otherwise(0)).alias("healing"),
        F.sum(F.when((prev > 0) & (hp == 0), 1).otherwise(0)).alias("downs"))


def damage_summary(stays: DataFrame, history: DataFrame) -> DataFrame:
    """Damage asked for and landed, overkill, healing and knockdowns per stay."""
    sums = damage_sums(history, STAY)
    zero = F.lit(0).cast("bigint")
    out = stays.select(*STAY).join(sums, STAY, "left")
    req = F.coalesce(F.col("damage_requested"), zero)
    applied = F.coalesce(F.col("damage_applied"), zero)
    return out.select(*STAY, req.alias("damage_requested"), applied.alias("damage_applied"),
                      (req - applied).alias("overkill"),
                      F.coalesce(F.col("healing"), zero).alias("healing"),
                      F.coalesce(F.col("downs"), zero).cast("bigint").alias("downs"))


def knockouts(history: DataFrame) -> DataFrame:
    """Changes that brought a standing participant down to zero."""
    return (history.where((F.col("previous") > 0) & (F.col("hitpoints") == 0))
            .select("request_id", *KEY, "ts"))


def revivals(history: DataFrame) -> DataFrame:
    """Changes that brought a downed participant back above zero."""
    return (history.where((F.col("previous") <= 0) & (F.col("hitpoints") > 0))
            .select("request_id", *KEY, "ts", "hitpoints"))


def encounter_outcomes(final_hp: DataFrame) -> DataFrame:
    """Standing and downed characters and creatures per encounter."""
    def count_of(kind: str, status: str):
        hit = (F.col("kind") == kind) & (F.col("status") == status)
        return F.sum(F.when(hit, 1).otherwise(0)).cast("bigint")
    return final_hp.groupBy("encounter_id").agg(
        count_of("character", "alive").alias("characters_up"),
        count_of("character", "down").alias("characters_down"),
        count_of("creature", "alive").alias("creatures_up"),
        count_of("creature", "down").alias("creatures_down"))


def changes_after_save(restored: DataFrame, hp_changes: DataFrame) -> DataFrame:
    """Changes with a non-null delta made after the participant's save."""
    changes = hp_changes.where(F.col("delta").isNotNull()).select(
        *KEY, "request_id", "ts", "delta")
    return (restored.select(*KEY, "saved_at", F.col("hitpoints").alias("hitpoints_saved"))
            .join(changes, KEY, "inner")
            .where(F.col("ts") > F.col("saved_at")))


def apply_hp_deltas(restored: DataFrame, hp_changes: DataFrame) -> DataFrame:
    """Apply each restored participant's single pending change once.

    The pending change is the latest entered (greatest ``request_id``) after
    the save; earlier ones were overwritten. ``max_by`` reduces it map-side.
    """
    pending = (changes_after_save(restored, hp_changes)
               .groupBy(*KEY).agg(F.max_by("delta", "request_id").alias("delta")))
    saved, delta = F.col("hitpoints_saved"), F.col("delta")
    applied = (F.when(delta.isNull(), saved)
               .when(delta < 0, F.greatest(F.lit(0), saved + delta))
               .otherwise(saved + delta))
    return (restored.select(*KEY, F.col("hitpoints").alias("hitpoints_saved"))
            .join(pending, KEY, "left")
            .select(*KEY, "hitpoints_saved", "delta", applied.alias("hitpoints")))


def resume_from_snapshot(restored: DataFrame, hp_changes: DataFrame,
                         chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Bring restored participants up to date with every change after their save."""
    after = changes_after_save(restored, hp_changes)
    applied = floored_running_values(after, KEY, "request_id", "delta", "hitpoints_saved",
                                     chunk_bits=chunk_bits, distinct=True)
    totals = applied.groupBy(*KEY).agg(F.max_by("value", "request_id").alias("_last"),
                                       F.count(F.lit(1)).alias("changes"))
    hp = F.coalesce(F.col("_last"), F.col("hitpoints"))
    return (restored.select(*KEY, "hitpoints").join(totals, KEY, "left")
            .select(*KEY, F.coalesce(F.col("changes"), F.lit(0)).alias("changes"),
                    hp.alias("hitpoints"), status_of(hp).alias("status")))
