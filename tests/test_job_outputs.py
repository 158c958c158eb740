"""Outputs of the batch jobs: complete, current, safe to read later, and right for extreme values."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest

from tests.builders import T0, TOPIC, log_rows, make_folder, record, user_row
from trackyard.plans import inspect, jobs, layout, users
from trackyard.plans.pipeline import pipeline
from trackyard.streaming.ingest import StreamState

NANOSECONDS = 1_790_000_000_000_000_000
# Made-up records. The stored user 1 has the device dev-1 and is 20 years old.
LOG = [
    record("track", event="Pay", properties={"amount": 1e20}),
    record("track", event="Pay", properties={"amount": 0.1}),
    record("track", event="Late", time=NANOSECONDS),
    record("profile_set", user_id=1, properties={"long": 0.12345678901234567, "huge": 1e30, "event": "x"}, event="Profile"),
    record("profile_increment", user_id=1, properties={"tiny": 1e-13, "cents": 0.1}),
    record("profile_increment", user_id=1, properties={"cents": 0.2}),
    record("profile_unset", user_id=1, properties={"age": None}),
]


def stored_event(number: int, date: datetime | None) -> tuple:
    return (f"dev-{number}", "track", "Old", T0, f"row{number}", f"8_{number}", T0, number, None, date, *[None] * 8)


def tables(spark, data_root, base) -> str:
    stored = [stored_event(1, None), stored_event(2, None), stored_event(3, T0.date())]
    return make_folder(
        spark, str(base), log_rows(LOG), f"{data_root}/sf0.001", [user_row(1, "dev-1", age=20.0)], stored
    )


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    return tables(spark, data_root, tmp_path_factory.mktemp("tables"))


@pytest.fixture
def growing(spark, data_root, tmp_path):
    return tables(spark, data_root, tmp_path / "tables")


def append(spark, folder: str, values: list) -> None:
    rows = [(TOPIC, 0, 900 + number, T0, value) for number, value in enumerate(values)]
    schema = "topic STRING, partition INT, offset BIGINT, log_ts TIMESTAMP, value STRING"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/track_log.parquet")


def test_undated_rows_stay_and_results_stay_readable(spark, growing):
    events, rejects = jobs.events_table(spark, growing), jobs.reject_log(spark, growing)
    assert {row["row_id"] for row in events.filter("source_pos like '8_%'").collect()} == {"row1", "row2", "row3"}
    jobs.reject_summary(spark, growing).count()
    jobs.widened_event_columns(spark, growing).count()
    assert events.count() == 5
    assert [(row["reason"]) for row in rejects.collect()] == ["bad_time"]
    append(spark, growing, [record("track", event="New")])
    assert jobs.events_table(spark, growing).count() == 6
    assert events.count() == 5


def test_a_later_run_extends_the_named_table(spark, growing, tmp_path):
    path = str(tmp_path / "events")
    assert jobs.update_events(pipeline(spark, growing), path).count() == 5
    append(spark, growing, [record("track", event="New")])
    assert jobs.update_events(pipeline(spark, growing), path).count() == 6
    assert jobs.update_events(pipeline(spark, growing), path).count() == 6


def test_profile_numbers_keep_their_value(spark, folder):
    final = {row["name"]: row for row in users.apply_mutations(spark, folder).collect()}
    numbers = {name: row["value_num"] for name, row in final.items() if row["value_num"] is not None}
    assert numbers == {"long": 0.12345678901234567, "huge": 1e30, "tiny": 1e-13, "cents": 0.3}
    added = {row["name"]: row["value"] for row in users.profile_increment(spark, folder).collect()}
    assert added == {"tiny": 1e-13, "cents": 0.3}


def test_an_unset_with_a_null_value_clears_the_property(spark, folder):
    assert [(row["name"], row["had_value"]) for row in users.profile_unset(spark, folder).collect()] == [("age", True)]
    assert users.users_table(spark, folder).first()["age"] is None
    payload = {row["name"] for row in inspect.project_profile_payload(spark, folder).collect()}
    assert "event" in payload and "age" not in payload
    assert "event" not in {row["column_name"] for row in jobs.evolve_schema(spark, folder).collect()}


def test_profile_types_apply_alone(spark, folder):
    found = {row["name"]: row["value_json"] for row in users.profile_set(spark, folder).collect()}
    assert (found["event"], found["event_"]) == ('"Profile"', '"x"')
    assert users.profile_set_once(spark, folder).count() == users.profile_delete(spark, folder).count() == 0


def test_stream_without_user_updates_shows_the_stored_users(spark, folder, tmp_path):
    p = pipeline(spark, folder)
    state = StreamState(
        spark, str(tmp_path / "stream"), replace(p.settings, with_user_update=False), p.declared_event_properties,
        users.users(spark, folder).stored_property_columns, p.tables.event_store, p.tables.user_store,
    )
    state.process(spark.read.parquet(f"{folder}/track_log.parquet"), 0)
    assert [(row["id"], row["age"]) for row in state.users_view().collect()] == [(1, 20.0)]
    assert state.events_view().count() == 5
