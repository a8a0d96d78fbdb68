"""Following characters by name across encounters."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import name_key
from ..plans.groups import linked_groups
from ..plans.scan import DEFAULT_CHUNK_BITS, running_sums
from ..schemas import CHARACTER, KEY
from ..session import materialize

#: Names are similar if the pieces they share are at least 3 of 4 of all their pieces.
SHARED, OF_ALL = 3, 4
PIECE = 3
#: About so many names are compared with so many others at once.
BLOCK = 1000
_COLUMNS = 4096

#: Companions have met in at least this share of all encounters, and in two of them.
COMPANION_SHARE = 1 / 5000


def character_names(entities: DataFrame) -> DataFrame:
    """``entities`` of kind character with their ``name_key``; those without a readable name are left out."""
    return (entities.where((F.col("kind") == CHARACTER) & F.col("name").isNotNull())
            .withColumn("name_key", name_key(F.col("name"))).where("name_key <> ''"))


def _shared(owner: np.ndarray, piece: np.ndarray, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many pieces each of ``rows`` shares with each of ``others``; name ``owner[i]`` has ``piece[i]``.

    The pieces are taken a few thousand at a time, so that the tables of who
    has which piece stay small.
    """
    shared = np.zeros((len(rows), len(others)), np.float32)
    used, piece = np.unique(piece, return_inverse=True)
    for first in range(0, len(used), _COLUMNS):
        here = (piece >= first) & (piece < first + _COLUMNS)
        has = np.zeros((max(rows.max(), others.max()) + 1, min(_COLUMNS, len(used) - first)), np.float32)
        has[owner[here], piece[here] - first] = 1
        shared += has[rows] @ has[others].T
    return shared


def _similar_in_block(key: tuple, names: pa.Table) -> pa.Table:
    """The similar pairs between two blocks of names that have a piece in common, or within one block.

    A pair that also has a rarer piece in common is left to that one, so every pair is found once.
    """
    met_at, one, two = (k.as_py() for k in key)
    block = names["block"].to_numpy()
    rows, others = np.flatnonzero(block == one), np.flatnonzero(block == two)
    if not len(rows) or not len(others):
        return pa.table({"item": names["name_key"][:0], "other": names["name_key"][:0]})
    lists = names["pieces"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.float32)
    owner = np.repeat(np.arange(len(lists)), sizes.astype(np.int64))
    coded = lists.flatten().dictionary_encode()
    piece = coded.indices.to_numpy(zero_copy_only=False)
    # Every name has the common piece once, and its rarer pieces stand before it.
    place = np.flatnonzero(piece == coded.dictionary.index(met_at).as_py())
    rarer = np.arange(len(piece)) < place[owner]
    shared = _shared(owner, piece, rows, others)
    of_all = sizes[rows][:, None] + sizes[others][None, :] - shared
    similar = (shared * OF_ALL >= of_all * SHARED) & (_shared(owner[rarer], piece[rarer], rows, others) == 0)
    if one == two:
        similar = np.triu(similar, 1)
    i, j = np.nonzero(similar)
    return pa.table({"item": names["name_key"].take(rows[i]), "other": names["name_key"].take(others[j])})


def similar_names(names: DataFrame) -> DataFrame:
    """All ordered pairs ``item``, ``other`` of the distinct ``name_key`` values that are similar.

    A name's pieces are its distinct runs of three characters, with a space
    at both ends. Two similar names must share one of the rarest pieces of
    each: so many that the rest alone would be too few. Only names that meet
    at such a piece are compared. Where very many meet, they are cut into
    blocks, and every two blocks are compared on their own.
    """
    padded = F.concat(F.lit(" "), "name_key", F.lit(" "))
    places = F.sequence(F.lit(1), F.char_length(padded) - (PIECE - 1))
    pieces = F.array_distinct(F.transform(places, lambda i: F.substring(padded, i, F.lit(PIECE))))
    names = names.select("name_key", pieces.alias("pieces"))
    spread = names.select("name_key", F.explode("pieces").alias("piece"))
    often = spread.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    rarest_first = F.array_sort(F.collect_list(F.struct("n", "piece")))
    ranked = materialize(spread.join(often, "piece").groupBy("name_key").agg(rarest_first.alias("ranked"))
                         .select("name_key", F.col("ranked.piece").alias("pieces")), "name_pieces")
    size = F.size("pieces")
    needed = F.ceil(size * SHARED / OF_ALL).cast("int")
    keyed = ranked.select("name_key", "pieces", F.explode(F.slice("pieces", F.lit(1), size - needed + 1)).alias("piece"))
    met = keyed.groupBy("piece").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"), F.count(F.lit(1)).alias("n"))
    placed = (keyed.join(met.where("n > 1").drop("n"), "piece")
              .withColumn("block", F.pmod(F.xxhash64("name_key"), "blocks"))
              .withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))))
    meetings = placed.select("piece", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"),
                             "block", "name_key", "pieces")
    found = materialize(meetings.groupBy("piece", "one", "two").applyInArrow(
        _similar_in_block, "item string, other string"), "similar_names")
    return found.unionByName(found.select(F.col("other").alias("item"), F.col("item").alias("other")))


def similar_characters(roster: DataFrame) -> DataFrame:
    """Names that are similar to others, the group they form, and in how many encounters each occurs."""
    seen = materialize(character_names(roster).groupBy("name_key").agg(
        F.count_distinct("encounter_id").alias("encounters")), "character_names")
    pairs = similar_names(seen)
    return (linked_groups(pairs).join(pairs.groupBy("item").agg(F.count(F.lit(1)).alias("similar")), "item")
            .withColumnRenamed("item", "name_key").join(seen, "name_key")
            .select("name_key", "group_key", "similar", "encounters"))


def character_careers(report: DataFrame, known: DataFrame, chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """What each name did and suffered over all its encounters, and its longest run without going down.

    ``report`` is the participant report. Entities of one encounter that share
    a name count as one character there.
    """
    sums = ["turns", "turn_damage", "turn_knockouts", "damage_taken", "times_down"]
    per_encounter = (report.join(character_names(known).select(*KEY, "name_key"), KEY)
                     .groupBy("name_key", "encounter_id").agg(*[F.sum(c).alias(c) for c in sums]))
    # Encounters between two falls have seen the same number of falls.
    falls = running_sums(per_encounter, ["name_key"], "encounter_id",
                         {"falls": (F.col("times_down") > 0).cast("bigint")}, chunk_bits=chunk_bits)
    runs = falls.groupBy("name_key", "falls").agg(
        F.count(F.lit(1)).alias("encounters"), F.count_if(F.col("times_down") == 0).alias("streak"),
        *[F.sum(c).alias(c) for c in sums])
    return runs.groupBy("name_key").agg(F.sum("encounters").alias("encounters"), *[F.sum(c).alias(c) for c in sums],
                                        F.max("streak").alias("longest_streak"))


def companions(stays: DataFrame, known: DataFrame, min_share: float = COMPANION_SHARE,
               min_confidence: float = 0.5) -> DataFrame:
    """Characters who usually join the encounters that certain others take part in.

    One row for each group ``present`` of names and a further name ``joins``
    that took part in at least ``min_confidence`` of the group's encounters:
    in how many (``encounters``), the share (``confidence``), and how much
    more often than that name takes part anywhere (``lift``). Names are
    compared by ``name_key``; a name counts once per encounter. Encounters
    without a named character count for nothing.
    """
    took_part = stays.select(*KEY).distinct().join(character_names(known).select(*KEY, "name_key"), KEY)
    parties = materialize(took_part.groupBy("encounter_id").agg(F.collect_set("name_key").alias("names")), "parties")
    total = parties.count()
    # Half an encounter less keeps rounding from asking for one more than is meant.
    least = max(2, math.ceil(min_share * total)) - 0.5
    if total < 2:
        rules = parties.sparkSession.createDataFrame(
            [], "antecedent array<string>, consequent array<string>, confidence double, lift double, support double")
    else:
        rules = FPGrowth(itemsCol="names", minSupport=least / total, minConfidence=min_confidence).fit(
            parties).associationRules
    return rules.select(F.array_sort("antecedent").alias("present"), F.col("consequent")[0].alias("joins"),
                        F.round(F.col("support") * total).cast("bigint").alias("encounters"), "confidence", "lift")
