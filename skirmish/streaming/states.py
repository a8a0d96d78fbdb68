"""Starting streams whose state is kept per key in RocksDB."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_HOUR_MS = 3_600_000


def start_with_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream with typed state and timers, which need the RocksDB state store.

    A query copies the session's settings when it starts, so the session's
    own choice for other streams is put back right after.
    """
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        return writer.start()
    finally:
        if before is None:
            spark.conf.unset(_PROVIDER)
        else:
            spark.conf.set(_PROVIDER, before)


def after_hour(ts_us: int) -> int:
    """The next full hour after a time, in milliseconds, so that a key has few different timers."""
    return (ts_us // 1000 // _HOUR_MS + 1) * _HOUR_MS
