"""Hit points of any participant at any past moment, from a stored index.

The changes of a stay are cut into chunks by request id. A run of changes acts
on the hit points before it like one step: ``max(value + total, least)``, where
``least`` is what the zero floor leaves at the end of the run. Two such steps
in a row make one of the same form, so a chunk is summed up in two numbers,
whatever came before it.

The index holds those summaries, one small row for each stay and chunk, and
for each change the two numbers of its chunk up to there. A question reads the
summaries of its stay and the one chunk it falls into. The changes are stored
in folders of about six days, and only the folders asked about are
read. A late change alters its own chunk and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.hitpoints import STAY, changes_of_stays
from ..session import small_tasks
from .scan import DEFAULT_CHUNK_BITS

FOLDER_BITS = 51

_STEP = ("encounter_id bigint, kind string, entity_id bigint, enrol_request_id bigint, chunk bigint, total bigint, "
         "least bigint")


def _after(value: Column, total: Column, least: Column) -> Column:
    """``value`` after a run of changes; ``least`` is null for a run without damage."""
    return F.greatest(value + total, least)


class HitpointIndex:
    """The index at ``path``; ``write`` builds it once, ``at`` answers any number of tables of questions."""

    def __init__(self, spark: SparkSession, path: str, chunk_bits: int = DEFAULT_CHUNK_BITS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.chunk_bits = chunk_bits

    def _places(self, request_id: str) -> dict[str, Column]:
        return {"chunk": F.shiftright(F.col(request_id), self.chunk_bits),
                "folder": F.shiftright(F.col(request_id), FOLDER_BITS)}

    def _changes(self) -> DataFrame:
        return self.spark.read.schema(f"{_STEP}, request_id bigint, folder bigint").parquet(f"{self.path}/changes")

    def write(self, stays: DataFrame, hp_changes: DataFrame) -> None:
        """Index the distinct changes made during each stay."""
        rows = changes_of_stays(stays.select(*STAY, "withdraw_request_id"), hp_changes).withColumns(
            self._places("request_id"))
        rows = rows.repartition(*STAY, "chunk").dropDuplicates([*STAY, "chunk", "request_id"])
        so_far = Window.partitionBy(*STAY, "chunk").orderBy("request_id").rowsBetween(Window.unboundedPreceding, 0)
        rows = (rows.withColumn("total", F.sum("delta").over(so_far))
                .withColumn("least", F.col("total") - F.min(F.when(F.col("delta") < 0, F.col("total"))).over(so_far)))
        # Rebalancing gives each folder a few files of good size, and a busy one more of them.
        with small_tasks(self.spark):
            (rows.select(*STAY, "request_id", "chunk", "folder", "total", "least").hint("rebalance", "folder")
             .write.partitionBy("folder").parquet(f"{self.path}/changes"))
        last = F.max_by(F.struct("total", "least"), "request_id").alias("last")
        (self._changes().groupBy(*STAY, "chunk").agg(last)
         .select(*STAY, "chunk", "last.*").write.parquet(f"{self.path}/chunks"))

    def at(self, questions: DataFrame) -> DataFrame:
        """``questions`` with the ``hitpoints`` their participants had just before ``request_id``.

        Each question names a stay, the hit points the stay began with
        (``start_hitpoints``) and a ``request_id`` within it; other columns
        are kept, repeated questions too.
        """
        asked = questions.select(*STAY, "request_id", "start_hitpoints", F.struct("*").alias("question")).withColumns(
            self._places("request_id"))
        stay = Window.partitionBy(*STAY)
        before = stay.orderBy("chunk", "is_chunk").rowsBetween(Window.unboundedPreceding, -1)
        chunks = (self.spark.read.schema(_STEP).parquet(f"{self.path}/chunks").join(asked, STAY, "left_semi")
                  .withColumn("sum", F.sum("total").over(stay.orderBy("chunk")))
                  .select(*STAY, "chunk", F.lit(True).alias("is_chunk"), "sum",
                          # What the floor of this chunk leaves, counted from the start of the stay.
                          (F.col("least") - F.col("sum")).alias("floor")))
        opened = (chunks.unionByName(asked.withColumn("is_chunk", F.lit(False)), allowMissingColumns=True)
                  .withColumns({"sum": F.coalesce(F.last("sum", ignorenulls=True).over(before), F.lit(0)),
                                "floor": F.max("floor").over(before)})
                  .where("not is_chunk")
                  .withColumn("opening", F.col("sum") + F.greatest("start_hitpoints", "floor")))
        asked_chunks = opened.select("folder", *STAY, "chunk").distinct()
        changes = (self._changes()
                   .join(asked_chunks, ["folder", *STAY, "chunk"], "left_semi")
                   .select(*STAY, "chunk", "request_id", F.struct("total", "least").alias("step")))
        within = Window.partitionBy(*STAY, "chunk").orderBy("request_id").rangeBetween(Window.unboundedPreceding, -1)
        last = F.last("step", ignorenulls=True).over(within)
        both = opened.select(*STAY, "chunk", "request_id", "opening", "question").unionByName(
            changes, allowMissingColumns=True)
        value = F.when(F.col("last").isNull(), F.col("opening")).otherwise(
            _after(F.col("opening"), F.col("last.total"), F.col("last.least")))
        return (both.withColumn("last", last).where("question is not null")
                .select("question.*", value.alias("hitpoints")))
