"""Request logs as streams."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import REQUEST_LOGS, TABLES
from ..session import is_directory, path_exists


def stream_log(spark: SparkSession, source_dir: str, name: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """One log as a stream of its stored rows, in file (arrival) order.

    ``source_dir`` holds a folder ``<name>/`` of arrival-ordered parts, which
    new files extend, or the table ``<name>.parquet``, itself a folder of
    parts or one file. An absent log is an error, not an empty stream.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = f"{source_dir.rstrip('/')}/{name}"
    for path in (folder, f"{folder}.parquet"):
        if is_directory(spark, path):
            return reader.parquet(path)
    if not path_exists(spark, f"{folder}.parquet"):
        raise FileNotFoundError(f"{source_dir} holds no request log {name}")
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def request_stream(spark: SparkSession, source_dir: str, names: list[str] | None = None,
                   max_files_per_trigger: int | None = None,
                   lateness: str | None = None) -> DataFrame:
    """The common request columns of several logs as one stream.

    With ``lateness`` each log gets its own event-time watermark before the
    union. Spark then advances the shared watermark by the slowest log, so a
    log whose files are picked up ahead of the others cannot make another
    log's on-time requests look late.
    """
    parts = []
    for name in names or list(REQUEST_LOGS):
        log = stream_log(spark, source_dir, name, max_files_per_trigger)
        if lateness:
            log = log.withWatermark("ts", lateness)
        parts.append(log.select(F.lit(REQUEST_LOGS[name]).alias("request_type"), "request_id",
                                "encounter_id", "ts", "received_at", "session_id"))
    return reduce(DataFrame.unionByName, parts)
