"""Removing exact copies, with very frequent texts kept out of the shuffle.

Texts are equal when they are the same after lower-casing A to Z. A
Misra-Gries summary of the digests, built inside each task and merged, names
every text that makes up more than a given share of the rows. These
candidates are counted exactly; the copy that stays and the size of each such
group are at most ``1 / share`` rows, which are broadcast, so their copies are
settled where they lie. All other digests are shuffled, and no group among
them is larger than that share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skirmish.llm.text import lower_ascii
from skirmish.session import materialize

FREQUENT_SHARE = 0.001


def _digested(docs: DataFrame, *carried: str) -> DataFrame:
    """Written once: the digest of each row's text, its id, a number of its own and ``carried``."""
    text = lower_ascii(F.coalesce(docs["text"], F.lit("")))
    return materialize(docs.select(docs["doc_id"], F.sha2(text, 256).alias("text_sha256"),
                                   F.monotonically_increasing_id().alias("row"), *carried), "digests")


def _marked(rows: DataFrame, share: float) -> DataFrame:
    """``rows`` with ``last`` (id and number of the row that stays) and ``group_size``."""
    last, size = F.max(F.struct("doc_id", "row")), F.count(F.lit(1))
    candidates = rows.stat.freqItems(["text_sha256"], share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256"))
    frequent = materialize(rows.join(F.broadcast(candidates), "text_sha256").groupBy("text_sha256")
                           .agg(last.alias("last"), size.alias("group_size")), "frequent_texts")
    group = Window.partitionBy("text_sha256")
    others = (rows.join(F.broadcast(frequent), "text_sha256", "left_anti")
              .withColumns({"last": last.over(group), "group_size": size.over(group)}))
    return rows.join(F.broadcast(frequent), "text_sha256").unionByName(others)


def mark_copies(docs: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """For each row of ``docs``, which row of its group of equal texts stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the
    normalised text's ``text_sha256``. The largest id stays; null ids come
    before all others. Where the largest id repeats in a group, exactly one of
    its rows is kept. A null text counts as empty, and an empty table gives an
    empty result. Other columns of ``docs`` are not looked at.
    """
    return _marked(_digested(docs), share).select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """The rows of ``docs`` that ``mark_copies`` keeps, with all their columns."""
    rows = _digested(docs.withColumn("_document", F.struct("*")), "_document")
    kept = _marked(rows.drop("_document"), share).where("row = last.row").select("row")
    return rows.join(kept, "row", "left_semi").select("_document.*")
