"""Reading the input tables with their explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLES
from ..session import path_exists

#: Before the first save there is no table of saved lists.
MAY_BE_ABSENT = {"snapshot_rows"}


def table_path(data_dir: str, name: str) -> str:
    """Path of one table below a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored sheet or request log with its declared schema.

    Absent saved lists count as empty; any other absent table is an error.
    """
    if name in MAY_BE_ABSENT and not path_exists(spark, table_path(data_dir, name)):
        return spark.createDataFrame([], TABLES[name])
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


class Inputs:
    """Lazy access to the tables of one data folder.

    Each attribute is a DataFrame over the stored file; nothing is read until
    an action runs, and the planner prunes the columns a job does not use.
    ``overrides`` replaces tables by other DataFrames of the same schema (a
    stream's landed requests, one encounter's rows).
    """

    def __init__(self, spark: SparkSession, data_dir: str,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)
