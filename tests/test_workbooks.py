"""Exported workbooks load back into the rosters and lists that the stored sheets give."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from skirmish import jobs
from skirmish.schemas import POOL_ROWS, SNAPSHOT_ROWS
from skirmish.session import scratch_path
from skirmish.sources import workbooks as wb
from skirmish.sources.rosters import load_rosters
from skirmish.sources.snapshots import restore_snapshots
from skirmish.sources.tables import Inputs

COLUMNS = ["encounter_id", "sheet", "kind", "entity_id", "name", "armor_class", "hitpoints", "initiative", "is_current"]


def without_empty_text(df):
    return df.select(*[F.when(F.col(n) != "", F.col(n)).alias(n) if t == "string" else F.col(n) for n, t in df.dtypes])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_workbooks_equal_stored_sheets(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    root = scratch_path(spark, "workbooks")
    got = jobs.open_workbooks(spark, data_dir, root)
    assert got.columns == COLUMNS
    i = Inputs(spark, data_dir)
    rosters = load_rosters(without_empty_text(i.pool_rows)).withColumn(
        "sheet", F.when(F.col("kind") == "character", "Characters").otherwise("Creatures")).withColumns(
        {"initiative": F.lit(None).cast("int"), "is_current": F.lit(None).cast("boolean")})
    active = restore_snapshots(without_empty_text(i.snapshot_rows)).withColumn("sheet", F.lit("Initiative"))
    assert spark_rows(got) == spark_rows(rosters.select(*COLUMNS).union(active.select(*COLUMNS)))
    assert spark.read.parquet(f"{root}/rejects").count() > 0


def test_awkward_names_and_refused_rows(spark):
    """Made-up sheets whose names look like the file's own marks."""
    names = ['a "b", c', "7,Characters", "x\r\ny\nz", "  é ", "é", '"', ",", "", None, "n" * 200_000]
    at = dt.datetime(2026, 1, 1)
    pool = [(1, "character", at, i, str(i), name, "10", "5") for i, name in enumerate(names, 1)]
    pool += [(1, "character", at, 50, "#7", "bad", "10", "5"), (2, "creature", at, 1, "3.0", "old", "1", "1"),
             (2, "creature", at + dt.timedelta(1), 1, "4", "new", "12", "-2")]
    saved = [(1, at, 1, "3C", "r\ns", 10, 4, 20, "➤"), (1, at, 2, "", "nobody", 10, 4, 20, None)]
    path = scratch_path(spark, "workbooks")
    wb.write_workbooks(spark.createDataFrame(pool, POOL_ROWS), spark.createDataFrame(saved, SNAPSHOT_ROWS), path)
    sheets = wb.read_workbooks(spark, path)
    got = {(r.encounter_id, r.sheet, r.entity_id): (r.name, r.hitpoints, r.is_current)
           for r in wb.workbook_entities(*sheets).collect()}
    assert got == {(1, "Characters", i): (name or None, 5, None) for i, name in enumerate(names, 1)} | {
        (2, "Creatures", 4): ("new", -2, None), (1, "Initiative", 3): ("r\ns", 4, True)}
    assert {tuple(r) for r in wb.workbook_rejects(*sheets).collect()} == {
        (1, "Characters", 11, "bad_id"), (1, "Initiative", 2, "bad_id")}
