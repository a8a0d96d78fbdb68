"""Session helpers: a sensible default session and a shared scratch area."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_TASK_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
#: Shuffled data that one task of a written table reads; its sorts and windows take many times as much memory.
TASK_SIZE = "16m"

_passing_tables: list[list[str]] = []


def build_session(master: str | None = None, app_name: str = "skirmish",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Timestamps are handled as absolute instants, but UTC as session time zone
    keeps displayed values equal to the stored ones. Adaptive execution is on
    so that shuffle partitions are coalesced and skewed joins split at run
    time.

    ``checkpoint_dir`` is only a fallback: a folder the cluster already names
    in ``spark.checkpoint.dir`` is kept.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    active = SparkSession.getActiveSession()
    named = active.conf.get(CHECKPOINT_CONF, None) if active else None
    if checkpoint_dir and not named:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Stores, stream checkpoints and intermediate tables of the jobs live below
    it, so that every executor can reach them and they outlive a lost
    executor. On a cluster the setting must be present; only a local-mode
    session without it gets a private temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster")
        # In local mode driver and executors share one machine, so a private
        # temporary folder is reachable by all of them.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skirmish-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Give each task of the queries that run inside this block at most ``TASK_SIZE`` of shuffled data.

    Adaptive execution merges shuffle partitions up to 64 MB by default, so
    larger inputs get larger tasks. The session's own choice is put back
    afterwards.
    """
    before = spark.conf.get(_TASK_SIZE_CONF, None)
    spark.conf.set(_TASK_SIZE_CONF, TASK_SIZE)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_TASK_SIZE_CONF)
        else:
            spark.conf.set(_TASK_SIZE_CONF, before)


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used for tables that several branches of a plan read (the membership
    log, the hit-point history): the table is computed once, and because it
    lives in reliable shared storage a lost executor costs a re-read, not a
    recomputation of the whole lineage. A written table is computed in one
    pass, unlike ``checkpoint()`` on an unpersisted plan, which runs the plan
    again to write its files, and its readers get column pruning and
    statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"tables/{name}")
    if _passing_tables:
        _passing_tables[-1].append(path)
    with small_tasks(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``materialize`` writes inside this block when it ends.

    For jobs that run again and again in one session, such as a stream's
    saves. Nothing built inside the block may be read after it.
    """
    made: list[str] = []
    _passing_tables.append(made)
    try:
        yield
    finally:
        _passing_tables.remove(made)
        for path in made:
            _remove(spark, path)


@contextmanager
def passing_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder below the checkpoint root that is removed when this block ends."""
    path = scratch_path(spark, name)
    try:
        yield path
    finally:
        _remove(spark, path)


def _remove(spark: SparkSession, path: str) -> None:
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on whatever file system it names."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on whatever file system it names."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
