"""Request traffic, without stored tables."""

from __future__ import annotations

from datetime import datetime, timezone

from skirmish.operators.activity import hourly_activity


def test_hourly_activity_moves_each_request_once(spark):
    """Repeated deliveries count once, and the requests are shuffled a single time."""
    at = [datetime(2026, 3, 1, 10, m, tzinfo=timezone.utc) for m in (0, 59)] + [datetime(2026, 3, 1, 11, tzinfo=timezone.utc)]
    rows = [("hp", 1, 7, at[0]), ("hp", 1, 7, at[0]), ("advance", 1, 7, at[1]), ("hp", 2, 7, at[2]), ("hp", 3, 8, at[2])]
    counted = hourly_activity(spark.createDataFrame(
        rows, "request_type string, request_id long, encounter_id long, ts timestamp"))
    got = {tuple(r) for r in counted.selectExpr("encounter_id", "hour(window_start)", "requests", "hp_requests").collect()}
    assert got == {(7, 10, 2, 1), (7, 11, 1, 1), (8, 11, 1, 1)}
    assert counted._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
