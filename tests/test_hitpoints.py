"""The floored counter: closed form against a step-by-step fold."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

import brute
from skirmish.plans.model import EncounterModel
from skirmish.plans.scan import floored_final_values, floored_running_values, nearest_value, running_sums
from pyspark.sql import functions as F

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("rid", T.LongType()),
                       T.StructField("delta", T.LongType()), T.StructField("start", T.LongType())])


def _apply(spark, start, deltas, chunk_bits):
    rows = [(1, (i + 1) * 10, d, start) for i, d in enumerate(deltas)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = floored_running_values(df, ["k"], "rid", "delta", "start", chunk_bits=chunk_bits)
    got = out.orderBy("rid").select("previous", "value").collect()
    return [r["previous"] for r in got], [r["value"] for r in got]


@pytest.mark.parametrize("start, deltas, expected", [
    (10, [-3], [7]),
    (10, [-10], [0]),
    (10, [-15, 4], [0, 4]),
    (10, [4, -15], [14, 0]),
    (10, [0], [10]),
    (-5, [2, -1], [-3, 0]),
])
@pytest.mark.parametrize("chunk_bits", [0, 4, 40])
def test_hand_traced_cases(spark, start, deltas, expected, chunk_bits):
    previous, values = _apply(spark, start, deltas, chunk_bits)
    assert values == expected
    assert previous == [start] + expected[:-1]


@settings(max_examples=15, deadline=None)
@given(start=st.integers(-20, 40), deltas=st.lists(st.integers(-30, 30), min_size=1, max_size=25),
       chunk_bits=st.sampled_from([0, 3, 5, 40]))
def test_closed_form_equals_fold(spark, start, deltas, chunk_bits):
    _, values = _apply(spark, start, deltas, chunk_bits)
    assert values == brute.floored(start, deltas)


def test_running_sums_split_across_chunks(spark):
    rows = [(k, rid, 1, 0) for k in (1, 2) for rid in range(1, 60, 3)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = running_sums(df, ["k"], "rid", {"n": F.col("delta")}, chunk_bits=2)
    got = {(r["k"], r["rid"]): r["n"] for r in out.collect()}
    for k in (1, 2):
        for i, rid in enumerate(range(1, 60, 3)):
            assert got[(k, rid)] == i + 1


def test_running_sums_drops_copies(spark):
    rows = [(1, 5, 1, 0), (1, 5, 1, 0), (1, 9, 1, 0)]
    out = running_sums(spark.createDataFrame(rows, SCHEMA), ["k"], "rid", {"n": F.col("delta")},
                       chunk_bits=1, distinct=True)
    assert sorted((r["rid"], r["n"]) for r in out.collect()) == [(5, 1), (9, 2)]


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize("chunk_bits", [0, 3, 40])
def test_nearest_value_against_brute_force(spark, after, chunk_bits):
    import random
    rng = random.Random(3)
    rows = [(k, rid, rng.choice([None, None, "a", "b", "c"]))
            for k in range(3) for rid in rng.sample(range(1, 200), 60)]
    df = spark.createDataFrame(rows, "k long, rid long, v string")
    out = nearest_value(df, ["k"], "rid", F.col("v"), "n", after=after, chunk_bits=chunk_bits)
    got = {(r["k"], r["rid"]): r["n"] for r in out.collect()}
    for k in range(3):
        seq = sorted((rid, v) for kk, rid, v in rows if kk == k)
        for i, (rid, _) in enumerate(seq):
            others = seq[i + 1:] if after else list(reversed(seq[:i]))
            assert got[(k, rid)] == next((x for _, x in others if x is not None), None)


def test_copies_are_dropped_in_order(spark):
    """Repeated changes count once, and no hash table has to hold all changes of a partition."""
    changes = spark.createDataFrame([(1, 6, 2, 10), (1, 5, -3, 10), (1, 5, -3, 10), (2, 5, -30, 10), (1, 6, 2, 10)],
                                    "stay long, request_id long, delta long, start long")
    applied = floored_running_values(changes, ["stay"], "request_id", "delta", "start", distinct=True)
    assert sorted(tuple(r) for r in applied.select("stay", "request_id", "previous", "value").collect()) == [
        (1, 5, 10, 7), (1, 6, 7, 9), (2, 5, 10, 0)]
    plan = applied._jdf.queryExecution().executedPlan().toString()
    grouped = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", plan)
    assert grouped and not any("request_id" in keys for keys in grouped)


@pytest.mark.parametrize("chunk_bits", [0, 3, 40])
def test_final_values_equal_the_last_running_ones(spark, chunk_bits):
    import random
    rng = random.Random(5)
    stays = {k: (rng.randint(-20, 40), [rng.randint(-30, 30) for _ in range(rng.randint(1, 30))]) for k in range(40)}
    rows = [(k, i, d, start) for k, (start, deltas) in stays.items() for i, d in enumerate(deltas)]
    df = spark.createDataFrame(rows + rows[::3], SCHEMA)
    out = floored_final_values(df, ["k"], "rid", "delta", "start", last=["delta"], chunk_bits=chunk_bits)
    assert sorted(tuple(r) for r in out.select("k", "value", "changes", "rid", "delta").collect()) == [
        (k, brute.floored(start, deltas)[-1], len(deltas), len(deltas) - 1, deltas[-1])
        for k, (start, deltas) in stays.items()]


def test_boards_need_no_history(spark, small_dir):
    """Current hit points come from the changes alone; the value after every change is not written."""
    model = EncounterModel(spark, small_dir)
    assert model.board.count() > 0
    assert "history" not in vars(model)
