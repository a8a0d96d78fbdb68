"""Groups of things that pairs link, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def linked_groups(pairs: DataFrame) -> DataFrame:
    """``item`` and ``group_key``, the smallest item of its group, for all items in ``pairs``.

    ``pairs`` holds ``item`` and ``other`` in both directions. Each round takes
    the smallest key among an item and its neighbours and then the key of that
    key, so the distance that a key travels about doubles with every round.
    """
    keys = materialize(pairs.groupBy("item").agg(F.least("item", F.min("other")).alias("group_key")), "groups")
    while True:
        near = pairs.join(keys.select(F.col("item").alias("other"), F.col("group_key").alias("theirs")), "other")
        lower = (keys.join(near.groupBy("item").agg(F.min("theirs").alias("theirs")), "item")
                 .select("item", F.col("group_key").alias("before"), F.least("group_key", "theirs").alias("via")))
        onward = keys.select(F.col("item").alias("via"), F.col("group_key").alias("further"))
        keys = materialize(lower.join(onward, "via").select(
            "item", F.least("via", "further").alias("group_key"), "before"), "groups")
        if not keys.where("group_key <> before").take(1):
            return keys.select("item", "group_key")
        keys = keys.drop("before")
