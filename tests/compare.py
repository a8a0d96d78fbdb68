"""Comparing a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from skirmish.schemas import TABLES


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, list):
        return tuple(_value(x) for x in v)
    return v


def rows_of(table) -> list[tuple]:
    """Rows of an Arrow table as comparable tuples, sorted."""
    cols = table.column_names
    out = [tuple(_value(r[c]) for c in cols) for r in table.to_pylist()]
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return rows_of(df.toArrow())


def sql_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.sql(sql).to_arrow_table())
