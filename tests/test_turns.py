"""Turn attribution against a one-request-at-a-time simulation."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import types as T

import brute
from compare import duckdb_over, rows_of, spark_rows
from skirmish import jobs
from skirmish.operators import turns as tn
from skirmish.reference_sql import reference_sql

ATTR_COLS = ["request_id", "encounter_id", "ts", "turn_no", "round_no", "kind", "entity_id"]


def _expected(data_dir):
    con = duckdb_over(data_dir)
    stays = con.sql(reference_sql()["membership_log"]).to_arrow_table().to_pylist()
    advances = con.sql("SELECT * FROM turn_advances").to_arrow_table().to_pylist()
    rows = brute.attribute_turns(stays, advances)
    return rows_of(pa.Table.from_pylist([dict(zip(ATTR_COLS, r)) for r in rows]))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_attribute_turns_matches_simulation(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert spark_rows(jobs.attribute_turns(spark, data_dir)) == _expected(data_dir)


STAY_SCHEMA = T.StructType([
    T.StructField("encounter_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("entity_id", T.LongType()), T.StructField("enrol_request_id", T.LongType()),
    T.StructField("enrol_ts", T.TimestampType()), T.StructField("initiative", T.IntegerType()),
    T.StructField("withdraw_request_id", T.LongType()),
    T.StructField("withdraw_ts", T.TimestampType())])
ADV_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("encounter_id", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("session_id", T.StringType())])

# Initiatives of the hand-traced cases: X 25, A 20, B 15, C 10, D 5, Y 1.
INIT = {"X": 25, "A": 20, "B": 15, "C": 10, "D": 5, "Y": 1}
IDS = {name: i + 1 for i, name in enumerate("XABCDY")}
T0 = dt.datetime(2026, 1, 1)


def _run_case(spark, members, advances, change):
    """Enrol members, advance, apply the change, advance once more; last actor and round."""
    seq = iter(range(1, 1000))
    stays, advs = {}, []
    for m in members:
        stays[m] = [1, "character", IDS[m], next(seq), T0, INIT[m], None, None]
    for _ in range(advances):
        advs.append(next(seq))
    for op, m in change:
        if op == "enrol":
            stays[m] = [1, "character", IDS[m], next(seq), T0, INIT[m], None, None]
        else:
            stays[m][6] = next(seq)
            stays[m][7] = T0
    advs.append(next(seq))
    s = spark.createDataFrame([tuple(v) for v in stays.values()], STAY_SCHEMA)
    a = spark.createDataFrame([(r, 1, T0 + dt.timedelta(seconds=r), T0, None) for r in advs],
                              ADV_SCHEMA)
    rows = tn.attribute_turns(s, a).orderBy("turn_no").collect()
    last = rows[-1]
    name = {v: k for k, v in IDS.items()}[last["entity_id"]]
    return f"{name}/{last['round_no']}"


@pytest.mark.parametrize("members, advances, change, expected", [
    ("ABC", 0, [], "A/1"),
    ("ABC", 3, [], "A/2"),
    ("AB", 2, [], "A/2"),
    ("A", 2, [], "A/3"),
    ("ABC", 2, [("enrol", "X")], "C/1"),
    ("ABC", 3, [("enrol", "Y")], "Y/1"),
    ("ABCD", 2, [("withdraw", "B")], "C/1"),
    ("ABC", 3, [("enrol", "X")], "X/2"),
    ("ABCD", 4, [("withdraw", "A")], "B/2"),
    ("ABC", 2, [("withdraw", "B")], "C/1"),
    ("ABCD", 3, [("withdraw", "C")], "D/1"),
    ("ABC", 3, [("withdraw", "A"), ("enrol", "X")], "X/2"),
    ("A", 1, [("withdraw", "A"), ("enrol", "B"), ("enrol", "C")], "B/1"),
])
def test_successor_rule_cases(spark, members, advances, change, expected):
    assert _run_case(spark, members, advances, change) == expected
