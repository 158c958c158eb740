"""Queries whose result plain SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from trackyard.plans import inspect, jobs
from trackyard.plans.oracle import ORACLE_SQL

QUERIES = {
    "read_log": inspect.read_log,
    "add_source_pos": inspect.add_source_pos,
    "duplicate_delivery_report": inspect.duplicate_delivery_report,
    "partition_backlog": inspect.partition_backlog,
    "create_tables": jobs.create_tables,
}
TABLES = ("track_log", "log_commits", "column_catalog", "tracked_projects", "user_store", "event_store")


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_query_matches_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expect = _rows(con.execute(ORACLE_SQL[name]).fetchall())
    got = _rows(QUERIES[name](spark, folder).collect())
    assert got == expect
