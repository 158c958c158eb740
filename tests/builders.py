"""Build small table folders for tests: a hand-written log plus the configuration tables."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

TOPIC = "ingest.tracking.v1"
T0 = datetime(2026, 10, 1, tzinfo=timezone.utc)

USER_STORE_SCHEMA = (
    "id BIGINT, first_id STRING, second_id STRING, source_pos STRING, synced_at TIMESTAMP, seq BIGINT, "
    "d_first_visit_time BIGINT, d_utm_source STRING, d_city STRING, d_province STRING, d_name STRING, "
    "gender STRING, age DOUBLE, incomelevel STRING, tags ARRAY<STRING>, points DOUBLE"
)
EVENT_STORE_SCHEMA = (
    "distinct_id STRING, type STRING, event STRING, time TIMESTAMP, row_id STRING, source_pos STRING, "
    "synced_at TIMESTAMP, seq BIGINT, user_id BIGINT, date DATE, d_os STRING, d_screen_width DOUBLE, "
    "d_is_login_id BIGINT, amount DOUBLE, from DOUBLE, logintime DOUBLE, register_date BIGINT, regtime STRING"
)


def record(type_, distinct_id="dev-1", *, event=None, time=1790000000000, project_id=2, properties=None,
           user_id=None, **top) -> str:
    """One JSON tracking record (made up for the tests)."""
    r = {"distinct_id": distinct_id, "type": type_, "time": time, "project_id": project_id, "project": "shopapp",
         "properties": properties if properties is not None else {}}
    if event is not None:
        r["event"] = event
    if user_id is not None:
        r["user_id"] = user_id
    r.update(top)
    return json.dumps(r, ensure_ascii=False)


def log_rows(values: list, partition: int = 0, start_offset: int = 100) -> list[tuple]:
    """Transport rows for ``values`` in arrival order, one second apart."""
    return [(TOPIC, partition, start_offset + i, T0 + timedelta(seconds=i), v) for i, v in enumerate(values)]


def make_folder(spark: SparkSession, base: str, rows: list[tuple], source: str, user_store: list | None = None,
                event_store: list | None = None) -> str:
    """Write a table folder: the given log, stored tables, and the configuration tables of ``source``."""
    spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, log_ts TIMESTAMP, value STRING").coalesce(
        1).write.mode("overwrite").parquet(f"{base}/track_log.parquet")
    spark.createDataFrame(user_store or [], USER_STORE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{base}/user_store.parquet")
    spark.createDataFrame(event_store or [], EVENT_STORE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{base}/event_store.parquet")
    for t in ("column_catalog", "tracked_projects", "log_commits"):
        spark.read.parquet(f"{source}/{t}.parquet").write.mode("overwrite").parquet(f"{base}/{t}.parquet")
    return base


def user_row(id_, first_id=None, second_id=None, seq=1, **props) -> tuple:
    cols = ["d_first_visit_time", "d_utm_source", "d_city", "d_province", "d_name", "gender", "age", "incomelevel",
            "tags", "points"]
    return (id_, first_id, second_id, f"9_{seq}", T0 - timedelta(days=30), seq, *[props.get(c) for c in cols])
