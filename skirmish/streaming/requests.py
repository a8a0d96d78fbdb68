"""Streaming ingest of the request logs and hourly request counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .sinks import BatchLog
from .sources import request_stream

# Requests arrive at most this long after they were made.
LATENESS = "2 days"

INGEST_SCHEMA = T.StructType([
    T.StructField("request_type", T.StringType()), T.StructField("request_id", T.LongType()),
    T.StructField("encounter_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("deliveries", T.LongType()),
    T.StructField("session_id", T.StringType())])

HOURLY_SCHEMA = T.StructType([
    T.StructField("encounter_id", T.LongType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("requests", T.LongType()), T.StructField("hp_requests", T.LongType())])


def _summarise(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("request_type", "request_id")
            .agg(F.first("encounter_id").alias("encounter_id"), F.first("ts").alias("ts"),
                 F.min("received_at").alias("received_at"),
                 F.sum("deliveries").cast("bigint").alias("deliveries"),
                 F.first("session_id").alias("session_id")))


def start_ingest(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                 trigger: dict | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each micro-batch's deliveries, summed per request, to the request log.

    No streaming state is kept: a request delivered in two batches has two
    log rows, and ``read_ingested`` sums them. The file source's offsets and
    the batch-keyed log make every delivery count exactly once across stops.
    """
    log = BatchLog(spark, table_path, INGEST_SCHEMA)
    rows = request_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(_summarise(batch.withColumn("deliveries", F.lit(1).cast("bigint"))), batch_id)

    return (rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The deduplicated request table: one row per request, deliveries summed."""
    return _summarise(BatchLog(spark, table_path, INGEST_SCHEMA).read()).select(
        *INGEST_SCHEMA.fieldNames())


def start_hourly_activity(spark: SparkSession, source_dir: str, table_path: str,
                          checkpoint: str, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per-encounter hourly request counts, updated as late requests arrive.

    Copies are dropped within the lateness bound and windows are whole UTC
    hours of request time. The watermark trails the newest request time by
    the lateness bound, so a window's state is dropped two days after it
    closes; every batch emits the windows it changed. Each log carries its
    own watermark and the slowest one governs.
    """
    log = BatchLog(spark, table_path, HOURLY_SCHEMA)
    rows = (request_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger,
                           lateness=LATENESS)
            .dropDuplicatesWithinWatermark(["request_type", "request_id"])
            .groupBy("encounter_id", F.window("ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum(F.when(F.col("request_type") == "hp", 1).otherwise(0)).cast("bigint")
                 .alias("hp_requests"))
            .select("encounter_id", F.col("w.start").alias("window_start"), "requests",
                    "hp_requests"))

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)

    return (rows.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_hourly_activity(spark: SparkSession, table_path: str) -> DataFrame:
    """Newest count of every (encounter, hour) window."""
    return BatchLog(spark, table_path, HOURLY_SCHEMA).latest(["encounter_id", "window_start"])
