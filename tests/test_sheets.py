"""Roster and saved-list sheets as CSV files."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from skirmish import jobs
from skirmish.sources import rosters as rs
from skirmish.sources import sheets
from skirmish.sources import snapshots as sn

T0 = dt.datetime(2026, 1, 1)


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="sheet-")
    path = os.path.join(folder, "sheet.csv")
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_roster_sheet_loads_like_stored_rows(spark):
    # A made-up sheet with CRLF line ends, a decimal, a bad id and a repeat.
    path = _write("ID,Name,Armor Class,Hitpoints\r\n1,Ana,12,30\r\n2,Bo,13.0,25.5\r\n"
                  "#3,Cy,14,20\r\n1,Ana,12,30\r\n")
    pool = sheets.read_roster_sheet(spark, path, 7, "character", T0)
    got = sorted(tuple(r) for r in rs.load_rosters(pool).collect())
    assert got == [(7, "character", 1, "Ana", 12, 30, 1), (7, "character", 2, "Bo", 13, 25, 2)]
    assert [(r["sheet_row"], r["reason"]) for r in rs.roster_rejects(pool).collect()] == \
        [(3, "bad_id")]


def test_saved_sheet_restores_marker_and_tags(spark):
    path = _write("ID,Name,Armor Class,Hitpoints,Initiative,Indicator\n"
                  "3C,Rat,10,4,20,\n1,Ana,12,30,15,➤\n2,Bo,13,25,15,\n")
    saved = sheets.read_saved_sheet(spark, path, 7, T0)
    rows = sorted((r["pos"], r["kind"], r["entity_id"], r["is_current"])
                  for r in sn.restore_snapshots(saved).collect())
    assert rows == [(1, "creature", 3, False), (2, "character", 1, True),
                    (3, "character", 2, False)]


def test_export_round_trips_through_saved_sheets(spark, small_dir):
    exported = jobs.export_tagged_table(spark, small_dir)
    out = tempfile.mkdtemp(prefix="sheets-")
    sheets.write_saved_sheets(exported, out)
    one = exported.select("encounter_id").first()["encounter_id"]
    files = glob.glob(os.path.join(out, f"encounter_id={one}", "*.csv"))
    back = sheets.read_saved_sheet(spark, files, one, T0)
    expected = sorted((r["row_pos"], r["id"], r["hitpoints"], r["indicator"])
                      for r in exported.where(f"encounter_id = {one}").collect())
    got = sorted((r["row_pos"], r["id"], r["hitpoints"], r["indicator"]) for r in back.collect())
    assert got == expected
