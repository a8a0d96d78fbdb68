"""Turn order, turn attribution and rounds.

Participants act in turn order: initiative descending, ties to the earlier
enrolment. The first advance marks the top participant in round 1 and each
wrap-around starts a new round. Downed participants still take turns.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import seconds_between
from ..plans.scan import DEFAULT_CHUNK_BITS, running_sums
from ..schemas import KEY
from ..session import materialize



def turn_order(participants: DataFrame) -> DataFrame:
    """Rank each encounter's participants: ``pos`` from 1, ``n`` participants.

    The window is per encounter over its participants only, whose number is
    bounded by the encounter's entities, not by the request logs.
    """
    per = Window.partitionBy("encounter_id")
    ranked = per.orderBy(F.col("initiative").desc(), F.col("enrol_request_id").asc())
    return participants.select(
        "encounter_id", "kind", "entity_id", "initiative",
        F.col("enrol_request_id").alias("entry_seq"),
        F.row_number().over(ranked).cast("bigint").alias("pos"),
        F.count(F.lit(1)).over(per).alias("n"))


def turn_lookahead(order: DataFrame, k: int = 2) -> DataFrame:
    """Who acts ``k`` places after each participant, wrapping around (a keyed self-join)."""
    if k < 0:
        raise ValueError("k must be non-negative")
    me = order.select("encounter_id", "kind", "entity_id",
                      (F.pmod(F.col("pos") - 1 + F.lit(k), F.col("n")) + 1).alias("_ahead"))
    other = order.select("encounter_id", F.col("pos").alias("_ahead"),
                         F.col("kind").alias("ahead_kind"),
                         F.col("entity_id").alias("ahead_entity_id"))
    return me.join(other, ["encounter_id", "_ahead"], "inner").drop("_ahead")


def participant_at(order: DataFrame, wanted: int = 3) -> DataFrame:
    """The participant at position ``wanted`` of each encounter, capped at the last."""
    if wanted < 1:
        raise ValueError("wanted must be at least 1")
    return (order.where(F.col("pos") == F.least(F.lit(wanted).cast("bigint"), F.col("n")))
            .select("encounter_id", "pos", "kind", "entity_id"))


def numbered_advances(turn_advances: DataFrame,
                      chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Distinct advances with ``k``, their 1-based number within the encounter.

    The running count goes through the chunked scan, so an encounter with a
    large share of all advances is still numbered by many tasks.
    """
    adv = turn_advances.select("encounter_id", "request_id", "ts")
    return running_sums(adv, ["encounter_id"], "request_id", {"k": F.lit(1).cast("bigint")},
                        chunk_bits=chunk_bits, distinct=True)


def assign_turns(order: DataFrame, turn_advances: DataFrame,
                 chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Actor and round of each advance, taking the final participants as fixed."""
    sizes = order.select("encounter_id", "n").dropDuplicates(["encounter_id"])
    adv = numbered_advances(turn_advances, chunk_bits).join(sizes, "encounter_id", "inner")
    adv = adv.select("request_id", "encounter_id", F.col("k").alias("turn_no"),
                     (F.floor((F.col("k") - 1) / F.col("n")) + 1).cast("bigint").alias("round_no"),
                     (F.pmod(F.col("k") - 1, F.col("n")) + 1).alias("pos"))
    return (adv.join(order.select("encounter_id", "pos", "kind", "entity_id"),
                     ["encounter_id", "pos"], "inner")
            .select("request_id", "encounter_id", "turn_no", "round_no", "kind", "entity_id"))


# -- turns while members come and go ----------------------------------------

_FOLD_SCHEMA = T.StructType([
    T.StructField("encounter_id", T.LongType()),
    T.StructField("seg_no", T.LongType()),
    T.StructField("adv_before", T.LongType()),
    T.StructField("acting_before", T.LongType()),
    T.StructField("p", T.LongType()),
    T.StructField("r", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("kinds", T.ArrayType(T.StringType())),
    T.StructField("ids", T.ArrayType(T.LongType())),
    T.StructField("initiative", T.IntegerType()),
    T.StructField("enrol_request_id", T.LongType()),
])


_FOLD_ARROW = pa.schema([
    pa.field("encounter_id", pa.int64()), pa.field("seg_no", pa.int64()),
    pa.field("adv_before", pa.int64()), pa.field("acting_before", pa.int64()),
    pa.field("p", pa.int64()), pa.field("r", pa.int64()), pa.field("n", pa.int64()),
    pa.field("kinds", pa.list_(pa.string())), pa.field("ids", pa.list_(pa.int64())),
    pa.field("initiative", pa.int32()), pa.field("enrol_request_id", pa.int64()),
])

# Where an encounter's turns stand: its number of turns, its round, who acted last and, unless the
# encounter has emptied since, the place that actor had in the turn order.
CURSOR_COLUMNS = ["encounter_id", "turn_no", "round_no", "kind", "entity_id", "initiative", "enrol_request_id"]
ROWS_AT_ONCE = 1000


def fold_segments(rows: list[dict]) -> Iterator[dict]:
    """Carry the turn cursor of one encounter across its membership changes.

    Input rows are the encounter's membership changes (``op`` enrol or
    withdraw, in ``event_no`` order), the cursor it starts from, if any
    (``op`` cursor), and, per segment between changes, the number of advances
    ``advances``. Segment ``s`` is the stretch after the ``s``-th change.
    Within a segment membership is fixed, so its advances walk round-robin
    from the cursor; only the segment's start offset ``p``, start round ``r``
    and sorted members are needed, and the k-th advance of the segment is
    member ``(p + k - 1) mod n`` in round ``r + (p + k - 1) div n``. The fold
    therefore touches one row per membership change, never one per advance.
    A last row with ``seg_no`` -1 holds the cursor that the encounter ends with.
    """
    encounter = rows[0]["encounter_id"]
    changes = sorted((r for r in rows if r["op"] in ("enrol", "withdraw")), key=lambda r: r["event_no"])
    advances = {r["seg_no"]: r["advances"] for r in rows if r["op"] is None}
    keys: list[tuple[int, int]] = []
    who: dict[tuple[int, int], tuple[str, int]] = {}
    cursor, last_actor = None, (None, None)
    rnd = 1
    adv_before = 0
    acting_before = 0
    for start in (r for r in rows if r["op"] == "cursor"):
        acting_before, rnd, last_actor = start["advances"], start["round_no"], (start["kind"], start["entity_id"])
        if start["enrol_request_id"] is not None:
            cursor = (-start["initiative"], start["enrol_request_id"])
    for seg in range(len(changes) + 1):
        count = advances.get(seg, 0)
        if count:
            n = len(keys)
            if n:
                if cursor is None:
                    p, r = 0, 1
                else:
                    p, r = bisect.bisect_right(keys, cursor), rnd
                yield {"encounter_id": encounter, "seg_no": seg, "adv_before": adv_before,
                       "acting_before": acting_before, "p": p, "r": r, "n": n,
                       "kinds": [who[x][0] for x in keys], "ids": [who[x][1] for x in keys]}
                last = p + count - 1
                cursor = keys[last % n]
                last_actor = who[cursor]
                rnd = r + last // n
                acting_before += count
            adv_before += count
        if seg < len(changes):
            change = changes[seg]
            key = (-change["initiative"], change["enrol_request_id"])
            if change["op"] == "enrol":
                bisect.insort(keys, key)
                who[key] = (change["kind"], change["entity_id"])
            else:
                keys.remove(key)
                del who[key]
                if not keys:
                    cursor, rnd = None, 1
    yield {"encounter_id": encounter, "seg_no": -1, "acting_before": acting_before, "r": rnd,
           "kinds": [last_actor[0]], "ids": [last_actor[1]],
           "initiative": None if cursor is None else -cursor[0],
           "enrol_request_id": None if cursor is None else cursor[1]}


def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run ``fold_segments`` for every encounter of one partition, one encounter in memory at a time."""
    arriving = (row for batch in batches for row in batch.to_pylist())
    out = (row for _, own in groupby(arriving, itemgetter("encounter_id")) for row in fold_segments(list(own)))
    while part := list(islice(out, ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_pylist(part, schema=_FOLD_ARROW)


def turn_segments(stays: DataFrame, turn_advances: DataFrame, cursors: DataFrame | None = None,
                  chunk_bits: int = DEFAULT_CHUNK_BITS) -> tuple[DataFrame, DataFrame]:
    """Advances with their segment and number, and the folded segments of each encounter.

    ``cursors`` says where the turns stood before the first of these
    advances; without it every encounter begins with its first turn.
    """
    change = ["encounter_id", "initiative", "enrol_request_id", "kind", "entity_id"]
    enrol = stays.select(*change, F.col("enrol_request_id").alias("request_id"), F.lit("enrol").alias("op"))
    leave = (stays.where(F.col("withdraw_request_id").isNotNull())
             .select(*change, F.col("withdraw_request_id").alias("request_id"), F.lit("withdraw").alias("op")))
    both = enrol.unionByName(leave).unionByName(
        turn_advances.select("encounter_id", "request_id", "ts"), allowMissingColumns=True)
    is_change = F.col("op").isNotNull().cast("bigint")
    scanned = materialize(running_sums(both, ["encounter_id"], "request_id",
                                       {"seg_no": is_change, "adv_no": (1 - is_change)},
                                       chunk_bits=chunk_bits, distinct=True),
                          "turn_segments")
    advances = scanned.where(F.col("op").isNull()).select(
        "encounter_id", "request_id", "ts", "seg_no", "adv_no")
    per_segment = advances.groupBy("encounter_id", "seg_no").agg(
        F.count(F.lit(1)).alias("advances"))
    fold_in = (scanned.where(F.col("op").isNotNull()).select(*change, "op", F.col("seg_no").alias("event_no"))
               .unionByName(per_segment, allowMissingColumns=True)
               .withColumn("round_no", F.lit(None).cast("bigint")))
    if cursors is not None:
        fold_in = fold_in.unionByName(cursors.withColumnRenamed("turn_no", "advances")
                                      .withColumn("op", F.lit("cursor")), allowMissingColumns=True)
    return advances, (fold_in.repartition("encounter_id")
                      .sortWithinPartitions("encounter_id")
                      .mapInArrow(fold_partition, _FOLD_SCHEMA))


def label_turns(advances: DataFrame, segments: DataFrame) -> DataFrame:
    """Actor, turn and round of each advance, by an equi-join with its segment and arithmetic."""
    x = F.col("p") + F.col("k") - 1
    idx = (F.pmod(x, F.col("n")) + 1).cast("int")
    return (advances.join(segments, ["encounter_id", "seg_no"], "inner")
            .withColumn("k", F.col("adv_no") - F.col("adv_before"))
            .select("request_id", "encounter_id", "ts",
                    (F.col("acting_before") + F.col("k")).alias("turn_no"),
                    (F.col("r") + F.floor(x / F.col("n"))).cast("bigint").alias("round_no"),
                    F.element_at("kinds", idx).alias("kind"),
                    F.element_at("ids", idx).alias("entity_id")))


def closing_cursors(segments: DataFrame) -> DataFrame:
    """Where the turns of each encounter stand after its last segment."""
    return segments.where("seg_no = -1").select(
        "encounter_id", F.col("acting_before").alias("turn_no"), F.col("r").alias("round_no"),
        F.col("kinds")[0].alias("kind"), F.col("ids")[0].alias("entity_id"), "initiative", "enrol_request_id")


def attribute_turns(stays: DataFrame, turn_advances: DataFrame,
                    chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Actor and round of each advance while participants join and leave.

    Successor rule: members are ordered by ``(-initiative, enrol_request_id)``;
    the next actor has the smallest key above the last actor's (which may
    have left since), else the smallest key in the next round; with no
    cursor the smallest key acts in round 1, and emptying an encounter drops
    the cursor.

    Plan: (1) a chunked running count over the encounter's membership changes
    and advances gives each advance its segment and number; (2) advances are
    counted per segment (partial aggregation); (3) ``fold_segments`` carries
    the cursor across one encounter's segments, over membership changes
    only; (4) ``label_turns`` labels every advance in parallel.
    """
    return label_turns(*turn_segments(stays, turn_advances, chunk_bits=chunk_bits))


def encounter_cursors(encounters: DataFrame, stays: DataFrame, attributed: DataFrame,
                      chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Current round, last actor and next actor of every encounter.

    The last actor is named also after it has left. A withdrawal that leaves
    nobody active drops the cursor and starts again at round 1. The next
    actor has the smallest ``(-initiative, enrol_request_id)`` key above the
    last actor's, else the smallest key in the next round.
    """
    last = (attributed.groupBy("encounter_id")
            .agg(F.max_by(F.struct("request_id", "round_no", "kind", "entity_id"), "request_id").alias("_l"))
            .select("encounter_id", "_l.*"))
    enter = stays.select("encounter_id", F.col("enrol_request_id").alias("request_id"), F.lit(1).alias("step"))
    leave = (stays.where(F.col("withdraw_request_id").isNotNull())
             .select("encounter_id", F.col("withdraw_request_id").alias("request_id"), F.lit(-1).alias("step")))
    emptied = (running_sums(enter.unionByName(leave), ["encounter_id"], "request_id",
                            {"active": F.col("step")}, chunk_bits=chunk_bits)
               .where((F.col("step") == -1) & (F.col("active") == 0))
               .groupBy("encounter_id").agg(F.max("request_id").alias("_emptied")))
    last = (last.join(emptied, "encounter_id", "left")
            .where(F.col("_emptied").isNull() | (F.col("_emptied") < F.col("request_id"))).drop("_emptied"))
    place = F.struct((-F.col("initiative")).alias("i"), F.col("enrol_request_id").alias("e"))
    acted = (stays.join(last, ["encounter_id", "kind", "entity_id"])
             .where((F.col("enrol_request_id") < F.col("request_id"))
                    & (F.col("withdraw_request_id").isNull()
                       | (F.col("withdraw_request_id") > F.col("request_id"))))
             .select("encounter_id", place.alias("_from")))
    cursor = last.join(acted, "encounter_id").select(
        "encounter_id", "round_no", F.col("kind").alias("last_kind"),
        F.col("entity_id").alias("last_entity_id"), "_from")
    wraps = F.coalesce(place <= F.col("_from"), F.lit(False))
    following = (stays.where(F.col("withdraw_request_id").isNull()).join(cursor, "encounter_id", "left")
                 .groupBy("encounter_id")
                 .agg(F.min(F.struct(wraps.alias("wraps"), place.alias("place"), "kind", "entity_id")).alias("_n")))
    round_no = F.coalesce("round_no", F.lit(1).cast("bigint"))
    return (encounters.join(cursor, "encounter_id", "left").join(following, "encounter_id", "left")
            .select("encounter_id", round_no.alias("round_no"), "last_kind", "last_entity_id",
                    F.col("_n.kind").alias("next_kind"), F.col("_n.entity_id").alias("next_entity_id"),
                    (round_no + F.col("_n.wraps").cast("bigint")).alias("next_round_no")))


def advance_turn(restored: DataFrame) -> DataFrame:
    """Move each restored encounter's marker on by one step.

    A saved list holds no round, so it counts as round 1: the participant
    after the marked one acts, or the first participant in round 2 when the
    marked one is last; with no marker the first participant acts in round 1.
    """
    per = Window.partitionBy("encounter_id")
    ranked = per.orderBy(F.col("initiative").desc(), F.col("row_pos").asc())
    q = (restored.withColumn("_q", F.row_number().over(ranked))
         .withColumn("_n", F.count(F.lit(1)).over(per)))
    q = q.withColumn("_cur", F.max(F.when(F.col("is_current"), F.col("_q"))).over(per))
    wrap = F.col("_cur") == F.col("_n")
    target = F.when(F.col("_cur").isNull() | wrap, F.lit(1)).otherwise(F.col("_cur") + 1)
    rnd = F.when(F.col("_cur").isNotNull() & wrap, F.lit(2)).otherwise(F.lit(1)).cast("bigint")
    return (q.where(F.col("_q") == target)
            .select("encounter_id", "kind", "entity_id", rnd.alias("round_no")))


def order_changed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Whether each encounter's ordered participant list differs between two states.

    Both inputs carry ``encounter_id, pos, kind, entity_id``. A full outer
    join on ``(encounter_id, pos)`` compares position by position, and a
    ``max`` per encounter flags any mismatch; no list is gathered into one
    row.
    """
    b = before.select("encounter_id", "pos", F.col("kind").alias("_bk"),
                      F.col("entity_id").alias("_bi"))
    a = after.select("encounter_id", "pos", F.col("kind").alias("_ak"),
                     F.col("entity_id").alias("_ai"))
    differs = ~(F.col("_bk").eqNullSafe(F.col("_ak")) & F.col("_bi").eqNullSafe(F.col("_ai")))
    return (b.join(a, ["encounter_id", "pos"], "full")
            .groupBy("encounter_id").agg(F.max(differs).alias("changed")))


def _longest_rising(values: Column) -> Column:
    """Length of the longest rising subsequence of an array of distinct numbers.

    ``ends`` holds, for each length, the smallest number that a rising
    subsequence of that length can end with so far.
    """
    def add(ends: Column, value: Column) -> Column:
        shorter = F.size(F.filter(ends, lambda end: end < value))
        return F.concat(F.slice(ends, F.lit(1), shorter), F.array(value),
                        F.slice(ends, shorter + 2, F.size(ends)))
    return F.size(F.aggregate(values, F.array().cast("array<bigint>"), add))


def order_moves(before: DataFrame, after: DataFrame) -> DataFrame:
    """Who joined, who left and how few participants changed place between two orders.

    Inputs as for ``order_changed``. Of the participants in both, the most
    that can have stayed in place form the longest rising subsequence of their
    old positions, read in the new order; the others moved.
    """
    both = (before.select(*KEY, F.col("pos").alias("old"))
            .join(after.select(*KEY, F.col("pos").alias("new")), KEY, "full"))
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    stayed = F.array_sort(F.collect_list(F.when(old & new, F.struct("new", "old"))))
    return (both.groupBy("encounter_id")
            .agg(F.count_if(~old).alias("joined"), F.count_if(~new).alias("departed"), stayed.alias("stayed"))
            .select("encounter_id", "joined", "departed",
                    (F.size("stayed") - _longest_rising(F.col("stayed.old"))).cast("bigint").alias("moved")))


def rounds_per_encounter(attributed: DataFrame) -> DataFrame:
    """Turns, rounds and distinct actors of each encounter's attributed turns."""
    return attributed.groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("turns"),
        F.max("round_no").alias("max_round"),
        F.max_by("round_no", "turn_no").alias("last_round"),
        F.count_distinct("kind", "entity_id").alias("actors"))


def turn_durations(attributed: DataFrame) -> DataFrame:
    """How long each participant's turns last, until the encounter's next turn.

    The next turn is found with an equi-join on ``(encounter_id, turn_no)``
    rather than a ``lead`` window, so a long encounter is not one task.
    """
    nxt = attributed.select("encounter_id", (F.col("turn_no") - 1).alias("turn_no"),
                            F.col("ts").alias("_next_ts"))
    timed = (attributed.join(nxt, ["encounter_id", "turn_no"], "left")
             .withColumn("_sec", seconds_between(F.col("ts"), F.col("_next_ts"))))
    return timed.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("turns"),
        F.count("_sec").alias("timed_turns"),
        F.avg("_sec").alias("avg_seconds"),
        F.max("_sec").alias("max_seconds"))
