"""Request logs: removing repeated deliveries and the combined request table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import REQUEST_LOGS
from .tables import Inputs


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request of a log.

    A re-delivered request repeats its whole row, so keeping any one row per
    ``request_id`` is exact. Spark plans this as a hash aggregate with a
    map-side partial step, so copies are dropped before the shuffle.
    """
    return log.dropDuplicates(["request_id"])


def typed_requests(log: DataFrame, request_type: str) -> DataFrame:
    """The common request columns of one log, tagged with its type."""
    return log.select(F.lit(request_type).alias("request_type"), "request_id",
                      "encounter_id", "ts", "received_at", "session_id")


def delivered_requests(inputs: Inputs) -> DataFrame:
    """The common columns of all seven logs, one row per delivery."""
    return reduce(DataFrame.unionByName, [typed_requests(inputs.table(name), rtype) for name, rtype in REQUEST_LOGS.items()])


def ingest_requests(inputs: Inputs) -> DataFrame:
    """One typed row per distinct request of all seven logs.

    ``received_at`` is the earliest arrival and ``deliveries`` the number of
    rows of the request. A repeated delivery repeats the whole request, so the
    grouping takes all its columns as keys: that plans as a hash aggregate
    with a partial step before the shuffle.
    """
    return (delivered_requests(inputs).groupBy("request_type", "request_id", "encounter_id", "ts", "session_id")
            .agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("deliveries"))
            .select("request_type", "request_id", "encounter_id", "ts", "received_at", "deliveries",
                    "session_id"))
