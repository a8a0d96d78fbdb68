"""Spreadsheet exports of many encounters: writing them and loading them in one run.

A workbook has up to three sheets: ``Characters`` and ``Creatures`` (the
rosters) and ``Initiative`` (the saved active list). Workbooks are exported as
CSV text, thousands to a file, since a file for each sheet would make a large
export slow to list and open. In a file, each sheet begins with a title row of
two cells, the encounter and the sheet's name, and its header; all other rows
have four or six cells. Empty cells stand for both null and empty text.

Whole files are handed to the tasks that parse them, so any store that Spark
reads will do.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import parse_number
from ..schemas import CHARACTER, CREATURE, KEY
from .rosters import load_rosters, roster_rejects
from .sheets import ROSTER_HEADER, SAVED_HEADER
from .snapshots import newest_saves, restore_snapshots, snapshot_rejects

SHEET_OF_KIND = {CHARACTER: "Characters", CREATURE: "Creatures"}
SAVED_SHEET = "Initiative"
SHEETS_PER_FILE = 10_000

_ROWS_AT_ONCE = 10_000
_CELLS = ["id", "name", "armor_class", "hitpoints", "initiative", "indicator"]
_PARSED = pa.schema([("encounter_id", pa.int64()), ("sheet", pa.string()), ("row", pa.int32()),
                     *[(cell, pa.string()) for cell in _CELLS]])
_PARSED_DDL = "encounter_id bigint, sheet string, row int, " + ", ".join(f"{cell} string" for cell in _CELLS)


def _cell(value: Column) -> Column:
    text = F.coalesce(value.cast("string"), F.lit(""))
    return F.when(text == "", text).otherwise(F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')))


def _sheets(rows: DataFrame, sheet: Column, order: str, header: list[str]) -> DataFrame:
    """One text per sheet, its rows in their order."""
    line = F.concat_ws(",", *[_cell(F.col(cell)) for cell in _CELLS[:len(header)]])
    title = F.concat_ws(",", F.col("encounter_id").cast("string"), "sheet")
    lines = F.transform(F.array_sort(F.collect_list(F.struct(order, line.alias("line")))), lambda row: row["line"])
    return (rows.withColumn("sheet", sheet).groupBy("encounter_id", "sheet").agg(lines.alias("lines"))
            .select(F.concat_ws("\n", title, F.lit(",".join(header)), "lines").alias("value")))


def write_workbooks(pool_rows: DataFrame, snapshot_rows: DataFrame, path: str) -> None:
    """Export each encounter's newest roster sheets and newest saved list to CSV files at ``path``."""
    sheet = ["encounter_id", "kind"]
    newest = pool_rows.groupBy(*sheet).agg(F.max("saved_at").alias("saved_at"))
    kinds = F.create_map(*[F.lit(x) for pair in SHEET_OF_KIND.items() for x in pair])
    rosters = _sheets(pool_rows.join(newest, [*sheet, "saved_at"], "left_semi"), kinds[F.col("kind")], "sheet_row",
                      ROSTER_HEADER)
    saved = _sheets(newest_saves(snapshot_rows), F.lit(SAVED_SHEET), "row_pos", SAVED_HEADER)
    rosters.union(saved).write.option("maxRecordsPerFile", SHEETS_PER_FILE).text(path)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2**31 - 1)

    def rows():
        for content in (value.as_py() for batch in batches for value in batch["content"]):
            encounter_id = sheet = None
            row = 0
            for cells in csv.reader(io.StringIO(content.decode(), newline="")):
                if len(cells) == 2:
                    encounter_id, sheet, row = int(cells[0]), cells[1], 0
                    continue
                if row:
                    yield {"encounter_id": encounter_id, "sheet": sheet, "row": row,
                           **dict(zip(_CELLS, (cell or None for cell in cells)))}
                row += 1

    parsed = rows()
    while part := list(islice(parsed, _ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_pylist(part, schema=_PARSED)


def read_workbooks(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The rows of all sheets at ``path`` in the layouts of stored roster sheets and saved lists."""
    files = spark.read.format("binaryFile").load(path).select("content")
    rows = files.mapInArrow(_parse, _PARSED_DDL).withColumn("saved_at", F.timestamp_seconds(F.lit(0)))
    kinds = F.create_map(*[F.lit(x) for kind, name in SHEET_OF_KIND.items() for x in (name, kind)])
    pool = rows.where(F.col("sheet") != SAVED_SHEET).select(
        "encounter_id", kinds[F.col("sheet")].alias("kind"), "saved_at", F.col("row").alias("sheet_row"), *_CELLS[:4])
    saved = rows.where(F.col("sheet") == SAVED_SHEET).select(
        "encounter_id", "saved_at", F.col("row").alias("row_pos"), "id", "name",
        parse_number(F.col("armor_class"), "int").alias("armor_class"),
        parse_number(F.col("hitpoints"), "bigint").alias("hitpoints"),
        parse_number(F.col("initiative"), "int").alias("initiative"), "indicator")
    return pool, saved


def _sheet_of_kind() -> Column:
    return F.when(F.col("kind") == CHARACTER, SHEET_OF_KIND[CHARACTER]).otherwise(SHEET_OF_KIND[CREATURE])


def workbook_entities(pool: DataFrame, saved: DataFrame) -> DataFrame:
    """The accepted rows of all sheets, typed; rosters have no initiative and no current turn."""
    columns = ["encounter_id", "sheet", *KEY[1:], "name", "armor_class", "hitpoints", "initiative", "is_current"]
    rosters = load_rosters(pool).select("*", _sheet_of_kind().alias("sheet"), F.lit(None).cast("int").alias("initiative"),
                                        F.lit(None).cast("boolean").alias("is_current"))
    active = restore_snapshots(saved).withColumn("sheet", F.lit(SAVED_SHEET))
    return rosters.select(*columns).union(active.select(*columns))


def workbook_rejects(pool: DataFrame, saved: DataFrame) -> DataFrame:
    """The refused rows: encounter, sheet, row within the sheet and reason."""
    return (roster_rejects(pool).select("encounter_id", _sheet_of_kind().alias("sheet"), F.col("sheet_row").alias("row"),
                                        "reason")
            .union(snapshot_rejects(saved).select("encounter_id", F.lit(SAVED_SHEET), "row_pos", "reason")))
