"""Uniform random shards of exactly equal row counts.

The rows of each block (a group of input partitions) are dealt to the shards
by a communication matrix: how many rows of each block go to each shard,
drawn from the multivariate hypergeometric distribution that a uniform
shuffle of all rows would give. The rows are permuted inside their block, cut
at the drawn counts, exchanged, and permuted again inside their shard, so
every assignment of rows to places is equally likely.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skirmish.session import materialize

MAX_BLOCKS = 4096
ROWS_PER_CELL = 1_000_000


def hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows, taken without replacement, are ``good`` ones.

    Exact inversion, searched outwards from the mode; takes time in
    proportion to the standard deviation.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    mode = min(high, max(low, (drawn + 1) * (good + 1) // (good + bad + 2)))
    at_mode = math.exp(log_choose(good, mode) + log_choose(bad, drawn - mode)
                       - log_choose(good + bad, drawn))
    left = rng.random() - at_mode
    down = up = mode
    p_down = p_up = at_mode
    while left > 0 and (down > low or up < high):
        if up < high:
            p_up *= (good - up) * (drawn - up) / ((up + 1) * (bad - drawn + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (bad - drawn + down) / ((good - down + 1) * (drawn - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
    return mode


def communication_matrix(block_rows: list[int], n_shards: int, seed: int) -> list[list[int]]:
    """Rows of each block that go to each shard; shard sizes differ by one at most."""
    rng = random.Random(seed)
    total = sum(block_rows)
    room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    matrix = []
    for rows in block_rows:
        counts, left, rest = [], rows, sum(room)
        for s in range(n_shards):
            rest -= room[s]
            counts.append(hypergeometric(rng, room[s], rest, left))
            left -= counts[-1]
        room = [r - c for r, c in zip(room, counts)]
        matrix.append(counts)
    return matrix


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """``df`` with the columns ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard).

    All columns of ``df`` travel through the exchange, so pass the narrow
    columns that identify a row and join the texts afterwards. Columns of
    ``df`` named ``shard`` or ``slot`` are replaced; repeated rows and nulls
    are rows like any other; an empty input gives an empty result. The
    result is fixed by the seed and the input's partitioning.
    """
    spark = df.sparkSession
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    rows = materialize(df.select(
        F.struct(*[df[c] for c in kept]).alias("row"),
        F.pmod(F.spark_partition_id(), F.lit(MAX_BLOCKS)).alias("block"),
        F.monotonically_increasing_id().alias("at")), "shards")
    sizes = sorted((r["block"], r["count"]) for r in rows.groupBy("block").count().collect())
    matrix = communication_matrix([n for _, n in sizes], n_shards, seed)
    ends = []
    for (block, _), counts in zip(sizes, matrix):
        total, bounds = 0, []
        for count in counts:
            total += count
            bounds.append(total)
        ends.append({"block": block, "ends": bounds})
    dealt = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(ends)), "array<struct<block:int,ends:array<bigint>>>")))
    in_block = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed), F.col("at")), "at")
    cells = max(8, sum(n for _, n in sizes) // (n_shards * ROWS_PER_CELL))
    sent = (rows.withColumn("place", F.row_number().over(in_block))
            .join(dealt, "block")
            .select("row", "at",
                    F.size(F.filter("ends", lambda end: end < F.col("place"))).alias("shard"),
                    F.xxhash64(F.lit(seed + 1), F.col("at")).alias("draw"))
            .withColumn("cell", F.pmod("draw", F.lit(cells)).cast("int")))
    sent = materialize(sent, "shards")
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sent.groupBy("shard", "cell").count()
               .select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    in_cell = Window.partitionBy("shard", "cell").orderBy("draw", "at")
    return (sent.withColumn("nth", F.row_number().over(in_cell) - 1)
            .join(offsets, ["shard", "cell"])
            .select("row.*", "shard", (F.col("first") + F.col("nth")).alias("slot")))


def shard_documents(docs: DataFrame, n_shards: int = 24, seed: int = 0) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text.

    ``size`` is the text's UTF-8 bytes plus 8 for the id; a null text has no
    bytes and checksum 0. Equal row counts are the law that holds.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(narrow, n_shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        "slot", F.lit(None).cast("int").alias("grown_shard"))
