"""Running aggregates that stay parallel when one key holds most of the rows.

A running window ``partitionBy(k).orderBy(o)`` puts every row of a key into
one task. When a single encounter or entity holds a large share of a log that
task becomes the whole job. These helpers compute the same running values as
a two-level prefix scan:

1. Rows are cut into chunks by their order value (``o >> chunk_bits``); the
   shuffle is on ``(k, chunk)``, so the chunks of a hot key spread over many
   tasks, and a window runs inside each chunk only.
2. Each chunk reduces to one summary row; a window over the (much smaller)
   summary table per key gives every chunk the combined value of all chunks
   before it.
3. A join on ``(k, chunk)`` adds that prefix to the rows. The row side keeps
   its partitioning, so only the summary table moves.

Any chunk width gives the same result because chunks follow the order
column; the width only sets how finely a hot key is split. With ids that
rise with time, ``chunk_bits = 46`` keeps one chunk to about five hours of
requests: a usual encounter has a chunk or two, so there are far fewer
summary rows than rows, and one that runs all year has almost two thousand.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_BITS = 46
_CHUNK = "_chunk"


def _join_back(rows: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Join per-chunk values back to the rows (keys must not be null).

    A plain equi-join on ``(keys, chunk)`` lets the row side keep the
    partitioning it was scanned with, so only the summary table moves.
    """
    return rows.join(summary, [*keys, _CHUNK], "inner")


def _chunked(df: DataFrame, order: str, chunk_bits: int) -> DataFrame:
    return df.withColumn(_CHUNK, F.shiftright(F.col(order), chunk_bits))


def _spread(df: DataFrame, keys: list[str], order: str, chunk_bits: int,
            distinct: bool) -> DataFrame:
    rows = _chunked(df, order, chunk_bits).repartition(*[F.col(k) for k in keys], F.col(_CHUNK))
    if distinct:
        # Copies of a row share key, chunk and order value, so they are neighbours
        # once a chunk is sorted. The scan needs that order anyway, and a sort
        # can spill where a hash table would hold the whole partition.
        before = F.lag(order).over(Window.partitionBy(*keys, _CHUNK).orderBy(order))
        rows = rows.withColumn("_before", before).where(f"_before is null or _before <> {order}").drop("_before")
    return rows


def running_sums(df: DataFrame, keys: Sequence[str], order: str,
                 measures: Mapping[str, Column], chunk_bits: int = DEFAULT_CHUNK_BITS,
                 distinct: bool = False) -> DataFrame:
    """Add the inclusive running sum of each measure per key in ``order``.

    Output has the input columns plus one column per entry of ``measures``.
    ``order`` must be unique per key after dropping copies; with ``distinct``
    rows repeating a key and order value count once.
    """
    keys = list(keys)
    rows = _spread(df, keys, order, chunk_bits, distinct)
    local = (Window.partitionBy(*keys, _CHUNK).orderBy(order)
             .rowsBetween(Window.unboundedPreceding, 0))
    for name, expr in measures.items():
        rows = rows.withColumn(f"_l_{name}", F.sum(expr).over(local))
    totals = rows.groupBy(*keys, _CHUNK).agg(
        *[F.max_by(F.col(f"_l_{name}"), F.col(order)).alias(f"_t_{name}") for name in measures])
    prior = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, _CHUNK, *[
        F.coalesce(F.sum(f"_t_{name}").over(prior), F.lit(0)).alias(f"_o_{name}")
        for name in measures])
    joined = _join_back(rows, offsets, keys)
    for name in measures:
        joined = joined.withColumn(name, F.col(f"_o_{name}") + F.col(f"_l_{name}"))
    return joined.drop(_CHUNK, *[f"_l_{n}" for n in measures], *[f"_o_{n}" for n in measures])


def floored_running_values(df: DataFrame, keys: Sequence[str], order: str, delta: str,
                           start: str, chunk_bits: int = DEFAULT_CHUNK_BITS,
                           distinct: bool = False) -> DataFrame:
    """Apply signed changes in order with a floor at zero for negative changes.

    For each key, starting from ``start``: a negative change gives
    ``max(0, value + delta)``, any other gives ``value + delta``. Adds
    ``previous`` (the value before the row) and ``value`` (after it).

    This is Lindley's recursion, which has a closed form over running sums:
    with ``S[t] = start + delta[1] + ... + delta[t]``,
    ``value[t] = S[t] - min(0, min{S[j] : j <= t, delta[j] < 0})``.
    Both the sum and the minimum are prefix aggregates, so they go through
    the two-level scan; the minimum of a later chunk is shifted by the sum of
    the chunks before it.
    """
    keys = list(keys)
    rows = _spread(df, keys, order, chunk_bits, distinct)
    within = Window.partitionBy(*keys, _CHUNK).orderBy(order)
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    rows = (rows.withColumn("_cum", F.sum(delta).over(upto))
            .withColumn("_negmin", F.min(F.when(F.col(delta) < 0, F.col("_cum"))).over(upto)))
    totals = rows.groupBy(*keys, _CHUNK).agg(
        F.max_by("_cum", order).alias("_sum"),
        F.max_by("_negmin", order).alias("_min"))
    by_chunk = Window.partitionBy(*keys).orderBy(_CHUNK)
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals.withColumn("_offset", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
               .withColumn("_prior_min",
                           F.min(F.col("_offset") + F.col("_min")).over(before))
               .select(*keys, _CHUNK, "_offset", "_prior_min"))
    joined = _join_back(rows, offsets, keys)
    base = F.col(start) + F.col("_offset")
    prior_floor = F.least(F.lit(0), F.coalesce(F.col(start) + F.col("_prior_min"), F.lit(0)))
    floor_now = F.least(prior_floor, F.coalesce(base + F.col("_negmin"), F.lit(0)))
    joined = joined.withColumn("value", base + F.col("_cum") - floor_now)
    value_before_chunk = base - prior_floor
    joined = joined.withColumn(
        "previous", F.coalesce(F.lag("value").over(within), value_before_chunk))
    return joined.drop(_CHUNK, "_cum", "_negmin", "_offset", "_prior_min")


def floored_final_values(df: DataFrame, keys: Sequence[str], order: str, delta: str, start: str,
                         last: Sequence[str] = (), chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Where ``floored_running_values`` ends for each key, without its values in between.

    One row per key: the ``value`` after its last change, the number of
    ``changes``, and the columns ``order`` and ``last`` of the last change.
    Rows repeating a key and order value count once. Only one row per chunk
    is left to combine, so no running value is joined back, sorted again or
    kept.
    """
    keys = list(keys)
    rows = _spread(df, keys, order, chunk_bits, distinct=True)
    upto = Window.partitionBy(*keys, _CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    chunks = rows.withColumn("_cum", F.sum(delta).over(upto)).groupBy(*keys, _CHUNK).agg(
        F.sum(delta).alias("_sum"),
        F.min(F.when(F.col(delta) < 0, F.col("_cum"))).alias("_min"),
        F.max(start).alias("_start"),
        F.count(F.lit(1)).alias("_count"),
        F.max(F.struct(order, *last)).alias("_last"))
    before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    lowest = F.min(F.col("_min") + F.col("_offset"))
    return (chunks.withColumn("_offset", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
            .groupBy(*keys).agg(
                (F.max("_start") + F.sum("_sum")
                 - F.least(F.lit(0), F.coalesce(F.max("_start") + lowest, F.lit(0)))).alias("value"),
                F.sum("_count").alias("changes"), F.max("_last").alias("_last"))
            .select(*keys, "value", "changes", "_last.*"))


def nearest_value(df: DataFrame, keys: Sequence[str], order: str, value: Column, name: str,
                  after: bool = False, chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Add ``name``: the nearest non-null ``value`` strictly before (or after) each row.

    "Nearest before" is the last non-null value of the rows that precede a
    row in ``order`` within its key; with ``after`` it is the first non-null
    value of the rows that follow. Both are associative (the later, or the
    earlier, non-null wins), so they go through the same two-level scan as
    ``running_sums``: inside each chunk a window finds the nearest value,
    and a window over one summary row per chunk supplies the value from the
    chunks before (or after) it.
    """
    keys = list(keys)
    rows = _chunked(df.withColumn("_v", value), order, chunk_bits).repartition(
        *[F.col(k) for k in keys], F.col(_CHUNK))
    o = F.col(order).desc() if after else F.col(order).asc()
    local = Window.partitionBy(*keys, _CHUNK).orderBy(o).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_local", F.last("_v", ignorenulls=True).over(local))
    pick = F.min_by if after else F.max_by
    totals = rows.groupBy(*keys, _CHUNK).agg(
        pick(F.col("_v"), F.when(F.col("_v").isNotNull(), F.col(order))).alias("_edge"))
    c = F.col(_CHUNK).desc() if after else F.col(_CHUNK).asc()
    prior = Window.partitionBy(*keys).orderBy(c).rowsBetween(Window.unboundedPreceding, -1)
    edges = totals.select(*keys, _CHUNK, F.last("_edge", ignorenulls=True).over(prior).alias("_prior"))
    joined = _join_back(rows, edges, keys)
    return (joined.withColumn(name, F.coalesce(F.col("_local"), F.col("_prior")))
            .drop(_CHUNK, "_v", "_local", "_prior"))


def running_max(df: DataFrame, keys: Sequence[str], order: str, value: Column, name: str,
                chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Add ``name``: the largest ``value`` of each row and those before it in ``order``, per key.

    ``value`` may be a struct, which compares by its fields in turn; nulls are
    skipped. A maximum of maxima is the maximum of all, so this goes through
    the same two-level scan as ``running_sums``.
    """
    keys = list(keys)
    rows = _chunked(df.withColumn("_v", value), order, chunk_bits).repartition(
        *[F.col(k) for k in keys], F.col(_CHUNK))
    local = Window.partitionBy(*keys, _CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_local", F.max("_v").over(local))
    prior = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    edges = rows.groupBy(*keys, _CHUNK).agg(F.max("_v").alias("_top")).select(
        *keys, _CHUNK, F.max("_top").over(prior).alias("_prior"))
    return (_join_back(rows, edges, keys).withColumn(name, F.greatest("_local", "_prior"))
            .drop(_CHUNK, "_v", "_local", "_prior"))
