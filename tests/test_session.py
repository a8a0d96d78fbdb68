"""Written tables: how much data one task takes."""

from __future__ import annotations

from pyspark.sql import functions as F

from skirmish import session

MERGING = "spark.sql.adaptive.coalescePartitions.minPartitionNum"


def test_a_written_table_is_made_by_small_tasks(spark, monkeypatch):
    """Shuffle partitions are merged up to the size of a task only, and the session's own size stays."""
    monkeypatch.setattr(session, "TASK_SIZE", "1m")
    own = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None)
    spark.conf.set(MERGING, "1")
    try:
        rows = spark.range(600_000).select("id", F.rand(1).alias("x")).repartition("id")
        table = session.materialize(rows)
    finally:
        spark.conf.unset(MERGING)
    assert len(table.inputFiles()) >= 4
    assert table.count() == 600_000
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) == own
