"""Every job that has reference SQL returns exactly the SQL's rows."""

from __future__ import annotations

import pytest

from compare import duckdb_over, spark_rows, sql_rows
from skirmish import jobs
from skirmish.reference_sql import reference_sql

NAMES = sorted(reference_sql())


@pytest.fixture(scope="module")
def connections(small_dir, odd_dir):
    return {"small": (small_dir, duckdb_over(small_dir)), "odd": (odd_dir, duckdb_over(odd_dir))}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, connections, name, which):
    data_dir, con = connections[which]
    expected = sql_rows(con, reference_sql()[name])
    got = spark_rows(getattr(jobs, name)(spark, data_dir))
    assert got == expected
