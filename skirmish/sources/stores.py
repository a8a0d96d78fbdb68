"""Versioned datasets on plain files: roster and snapshot stores.

A store is a folder of versions ``v<number>``. A writer always writes a new
version folder, so a job never overwrites a path it reads, and Spark's
commit marks a finished version with ``_SUCCESS``. Readers take the newest
version that has the marker, so they see the old or the new content, never a
mix. Writing the same content again gives a new version with equal rows;
a caller that passes its own version number (a stream batch id) makes a
retried write land in the same folder.

Old versions are left in place; pruning them is a retention decision for
whoever owns the store.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import SNAPSHOT_ROWS
from .rosters import ROSTER_COLUMNS

_VERSION = re.compile(r"^v(\d+)$")

ROSTER_STORE_SCHEMA = T.StructType([
    T.StructField("encounter_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("entity_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("armor_class", T.IntegerType()), T.StructField("hitpoints", T.LongType()),
    T.StructField("sheet_row", T.IntegerType())])

SNAPSHOT_STORE_SCHEMA = SNAPSHOT_ROWS

EXPORT_STORE_SCHEMA = T.StructType([
    T.StructField("encounter_id", T.LongType()), T.StructField("row_pos", T.IntegerType()),
    T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("armor_class", T.IntegerType()), T.StructField("hitpoints", T.LongType()),
    T.StructField("initiative", T.IntegerType()), T.StructField("indicator", T.StringType())])


class VersionedStore:
    """A dataset at ``path`` whose content is replaced one version at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return root, root.getFileSystem(conf), jvm

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        root, fs, jvm = self._fs()
        if not fs.exists(root):
            return []
        done = []
        for status in fs.listStatus(root):
            m = _VERSION.match(status.getPath().getName())
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(int(m.group(1)))
        return sorted(done)

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v{version:010d}"

    def read(self, version: int | None = None) -> DataFrame:
        """The newest committed version (or the newest up to ``version``); an empty frame when there is none."""
        done = [v for v in self.versions() if version is None or v <= version]
        if not done:
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self.schema).parquet(self._version_path(done[-1]))
        return df.select(*self.schema.fieldNames())

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a new version (or as ``version``) and return its number.

        A given ``version`` is written with overwrite semantics, so a retried
        write of the same batch replaces its own partial output only.
        """
        if version is None:
            done = self.versions()
            version = (done[-1] + 1) if done else 1
        writer = df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self._version_path(version))
        return version


def roster_store(spark: SparkSession, path: str) -> VersionedStore:
    """Store of typed rosters, partitioned by kind so readers of one kind prune."""
    return VersionedStore(spark, path, ROSTER_STORE_SCHEMA, partition_by=("kind",))


def snapshot_store(spark: SparkSession, path: str,
                   schema: T.StructType = SNAPSHOT_STORE_SCHEMA) -> VersionedStore:
    """Store of saved active lists (raw rows, one save per encounter)."""
    return VersionedStore(spark, path, schema)


def write_rosters(store: VersionedStore, roster: DataFrame) -> DataFrame:
    """Replace the stored rosters with ``roster`` and read them back."""
    store.write(roster.select(*ROSTER_COLUMNS))
    return store.read().select(*ROSTER_COLUMNS)


def merge_saves(current: DataFrame, saves: DataFrame) -> DataFrame:
    """Upsert saves by encounter: a newer save replaces all rows of its encounter.

    Both sides hold raw snapshot rows. Per encounter the rows with the
    greatest ``saved_at`` across both win; a window on the encounter picks
    them, so no encounter's rows are mixed from two saves.
    """
    both = current.unionByName(saves)
    newest = F.max("saved_at").over(Window.partitionBy("encounter_id"))
    return (both.withColumn("_newest", newest).where(F.col("saved_at") == F.col("_newest"))
            .drop("_newest").dropDuplicates(["encounter_id", "saved_at", "row_pos"]))


def clear_reset_encounters(current: DataFrame, resets: DataFrame) -> DataFrame:
    """Empty each encounter whose latest reset is not older than its save.

    ``resets`` holds ``encounter_id, ts`` of reset requests; a save survives
    only when its ``saved_at`` is later than the encounter's latest reset.
    """
    latest = resets.groupBy("encounter_id").agg(F.max("ts").alias("_reset_ts"))
    return (current.join(latest, "encounter_id", "left")
            .where(F.col("_reset_ts").isNull() | (F.col("saved_at") > F.col("_reset_ts")))
            .drop("_reset_ts"))
