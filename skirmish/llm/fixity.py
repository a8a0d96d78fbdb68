"""Locating damaged records in a replica of an archive with Merkle trees.

Records are hashed, and ordered ranges of them are hashed into a parent, level
by level, up to one root for each archive file. Two replicas are compared from
the roots; only the children of ranges whose hashes differ are looked at.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skirmish.session import materialize

RANGE_BITS = 4
#: The smallest ranges of an archive file are 64 KB long.
OFFSET_BITS = 16


def _any_order(part: str) -> Column:
    """One hash for any number of hashes in any order: their count and the sums of their quarters."""
    quarters = [F.sum(F.conv(F.substring(part, at, 16), 16, 10).cast("decimal(20)")) for at in (1, 17, 33, 49)]
    return F.sha2(F.concat_ws(",", F.count("*"), *quarters), 256)


def merkle_levels(records: DataFrame, order: str, levels: int, files: Sequence[str] = (),
                  first_bits: int = RANGE_BITS) -> list[DataFrame]:
    """Tables of ``files``, ``node`` and ``digest``: single records first, ever larger ranges after them.

    The first ranges span ``2 ** first_bits`` values of ``order``, each later
    one 16 ranges of the level below. All columns count; a record without an
    ``order`` value stands at -1, and records that share one are hashed
    together.
    """
    content = F.to_json(F.struct(*[records[c] for c in sorted(records.columns)]), {"ignoreNullFields": "false"})
    rows = records.select(*files, F.coalesce(records[order].cast("bigint"), F.lit(-1)).alias("node"),
                          F.sha2(content, 256).alias("part"))
    out = [materialize(rows.groupBy(*files, "node").agg(_any_order("part").alias("digest")), "merkle")]
    for level in range(levels):
        children = F.array_sort(F.collect_list(F.struct("node", "digest")))
        ranges = out[-1].groupBy(*files, F.shiftright("node", RANGE_BITS if level else first_bits).alias("parent"))
        out.append(materialize(ranges.agg(F.sha2(F.to_json(children), 256).alias("digest"))
                               .withColumnRenamed("parent", "node"), "merkle"))
    return out


def damaged_records(original: DataFrame, replica: DataFrame, order: str, files: Sequence[str] = (),
                    first_bits: int = RANGE_BITS) -> DataFrame:
    """``files``, ``record`` and ``state`` (changed, missing or extra) wherever the replica differs.

    ``record`` is the value of ``order``, -1 for null. With ``files``, columns
    without nulls, each file has a tree of its own. Equal or empty tables give
    no rows; a record that only one side repeats counts as changed.
    """
    last = max(original.agg(F.max(order)).first()[0] or 0, replica.agg(F.max(order)).first()[0] or 0)
    levels = 1 + max(0, -(-(int(last).bit_length() - first_bits) // RANGE_BITS))
    trees = zip(merkle_levels(original, order, levels, files, first_bits),
                merkle_levels(replica, order, levels, files, first_bits))
    suspects = None
    for level, (ours, theirs) in reversed(list(enumerate(trees))):
        if suspects is not None:
            parent = F.shiftright("node", RANGE_BITS if level else first_bits)
            ours, theirs = (t.withColumn("parent", parent).join(suspects, [*files, "parent"], "left_semi")
                            .drop("parent") for t in (ours, theirs))
        both = ours.join(theirs.withColumnRenamed("digest", "other"), [*files, "node"], "full")
        differing = materialize(both.where(~F.col("digest").eqNullSafe(F.col("other"))), "merkle")
        suspects = differing.select(*files, F.col("node").alias("parent"))
    return differing.select(*files, F.col("node").alias("record"), F.when(F.col("other").isNull(), "missing")
                            .when(F.col("digest").isNull(), "extra").otherwise("changed").alias("state"))


def audit_archives(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Which records of a replica's WARC files are not as in the original.

    Both sides are stored results of ``warc.record_index``. An index kept from
    the day of writing is enough; the original files need not be read again.
    Returns ``archive``, ``offset``, ``state``, and the ``record_id`` and
    ``url`` of the page to fetch again (null for extra records). The files are
    compared byte by byte in place, so a byte too many moves, and thereby
    damages, all that follows it in its file.
    """
    found = damaged_records(original, replica, "offset", ["archive"], OFFSET_BITS)
    return (found.withColumnRenamed("record", "offset").join(original, ["archive", "offset"], "left")
            .select("archive", "offset", "state", "record_id", "url"))
