"""Batch-keyed logs: the sink side of every stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import path_exists

BATCH = "batch_id"


class BatchLog:
    """Rows written per micro-batch under ``<path>/batch_id=<n>``.

    Writing a batch overwrites only that batch's folder, so a batch that is
    retried after a failure replaces its own partial output. Readers see the
    whole log, or the newest row per key for logs of updates.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        (rows.select(*self.schema.fieldNames()).write.mode("overwrite")
         .parquet(f"{self.path}/{BATCH}={batch_id:012d}"))

    def read(self) -> DataFrame:
        """All logged rows with their ``batch_id``; empty when nothing was written."""
        full = T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path)

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """The newest logged row per key (greatest batch id)."""
        others = [c for c in self.schema.fieldNames() if c not in keys]
        newest = F.max_by(F.struct(*others), F.col(BATCH)).alias("_row")
        return (self.read().groupBy(*keys).agg(newest)
                .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
                .select(*self.schema.fieldNames()))
