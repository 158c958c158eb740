"""Operators against rows written by hand, for one small log and two small tables."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from tests.builders import T0, log_rows, make_folder, record, user_row
from trackyard.plans import inspect, jobs, users

START = 1_790_000_000_000  # 2026-09-21 14:13:20 UTC
# Made-up records, at the positions 0_100, 0_101 and so on.
LOG = [
    # 100: transport fields, a preset name at both levels, and values of every declared kind.
    record("track", "dev-1", event="View", time=START, user_id=1, lib={"v": 1}, ver="2", _track_id=5, recv_time=7, **{"$top": 1},
           properties={"$os": "iOS", "$is_login_id": False, "amount": "12.5", "LoginTime": 3, "register_date": 20261001,
                       "regtime": "2026-10-01 08:00:00", "from": 2, "colour": "red", "recv_time": 11}),
    # 101: the same user signs in. A list and a nested object are new columns.
    record("track", "login-1", event="View", time=START + 1000, user_id=1,
           properties={"$is_login_id": True, "amount": "many", "colour": 4, "sizes": ["s", "m"], "ext": {"a": {"b": 1}}}),
    # 102 and 103: signups, of which only the first is complete.
    record("track_signup", "login-2", event="SignUp", time=START + 2000, user_id=2, original_id="dev-2", properties={"logintime": 9}),
    record("track_signup", "login-3", event="SignUp", time=START + 3000, original_id="dev-3", properties={"regtime": "b"}),
    # 104 and 105: user 3 has an age and no points.
    record("profile_set_once", user_id=3, properties={"age": 50, "points": 6, "city": "X"}),
    record("profile_set_once", user_id=3, properties={"points": 8, "city": None}),
    # 106 to 108: two deletes of a stored user, one of an unknown one.
    record("profile_delete", user_id=3, properties={"age": 1}),
    record("profile_delete", user_id=3),
    record("profile_delete", user_id=9),
    # 109: an anonymous event of a second device of user 1.
    record("track", "dev-9", event="View", time=START - 1000, user_id=1, properties={"$is_login_id": False}),
]
STORED_USERS = [user_row(1, "dev-0", "login-0", seq=1), user_row(3, "dev-5", None, seq=2, age=40.0), user_row(4, None, "login-4", seq=3)]
STORED_EVENTS = [("dev-2", "track", "Old", T0 - timedelta(days=40), "row1", "8_1", T0, 1, None, None, "Web", None, None, None, None, 5.0, 20200101, "a")]


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("expected"))
    return make_folder(spark, base, log_rows(LOG), f"{data_root}/sf0.001", STORED_USERS, STORED_EVENTS)


def rows(frame, *columns):
    return {tuple(row[column] for column in columns) for row in frame.collect()}


def test_drop_transport_fields(spark, folder):
    found = inspect.drop_transport_fields(spark, folder).filter("source_pos = '0_100'")
    assert rows(found, "field", "value_json") == {
        ("distinct_id", '"dev-1"'), ("type", '"track"'), ("event", '"View"'), ("time", str(START)), ("project_id", "2"),
        ("project", '"shopapp"'), ("user_id", "1"), ("recv_time", "7"), ("$top", "1"),
    }


def test_rename_preset_fields(spark, folder):
    found = inspect.rename_preset_fields(spark, folder).filter("source_pos = '0_100' and key != new_key")
    assert rows(found, "level", "key", "new_key") == {
        ("top", "$top", "d_top"), ("properties", "$os", "d_os"), ("properties", "$is_login_id", "d_is_login_id"),
    }


def test_flatten_properties(spark, folder):
    found = inspect.flatten_properties(spark, folder).filter("source_pos = '0_101'")
    flat = {row["name"]: json.loads(row["value_json"]) for row in found.collect()}
    assert flat == {
        "distinct_id": "login-1", "type": "track", "event": "View", "time": START + 1000, "project_id": 2, "project": "shopapp",
        "user_id": 1, "d_is_login_id": True, "amount": "many", "colour": 4, "sizes": ["s", "m"], "ext": {"a": {"b": 1}},
    }


def test_split_signups(spark, folder):
    assert rows(inspect.split_signups(spark, folder), "source_pos", "distinct_id", "original_id", "user_id", "time_ms") == {
        ("0_102", "login-2", "dev-2", 2, START + 2000), ("0_103", "login-3", "dev-3", None, START + 3000),
    }
    assert ("0_102", "events_and_users") in rows(inspect.route_by_type(spark, folder), "source_pos", "route")


def test_conform_to_schema(spark, folder):
    columns = ("source_pos", "d_os", "d_is_login_id", "amount", "logintime", "register_date", "regtime", "from", "d_screen_width")
    found = inspect.conform_to_schema(spark, folder).filter("source_pos in ('0_100', '0_101')")
    assert rows(found, *columns) == {
        ("0_100", "iOS", 0, 12.5, 3.0, 20261001, "2026-10-01 08:00:00", 2.0, None),
        ("0_101", None, 1, None, None, None, None, None, None),
    }


def test_evolve_schema(spark, folder):
    found = jobs.evolve_schema(spark, folder)
    assert rows(found, "table_name", "column_name", "data_type", "first_source_pos") == {
        ("events", "colour", "string", "0_100"), ("events", "d_receive_time", "double", "0_100"),
        ("events", "recv_time", "double", "0_100"), ("events", "d_top", "double", "0_100"),
        ("events", "sizes", "array<string>", "0_101"), ("events", "ext", "variant", "0_101"),
        ("users", "city", "string", "0_104"),
    }


def test_create_tables(spark, folder):
    created = jobs.create_tables(spark, folder)
    main = created.filter("project_id = 2 and table_name = 'events'")
    assert rows(main.filter("ordinal <= 6"), "ordinal", "column_name", "data_type", "nullable") == {
        (1, "distinct_id", "string", False), (2, "type", "string", False), (3, "event", "string", False),
        (4, "time", "timestamp", False), (5, "row_id", "string", False), (6, "source_pos", "string", True),
    }
    assert main.count() == 18 and created.filter("table_name = 'users'").count() == 4 * 16
    project = spark.read.parquet(f"{folder}/tracked_projects.parquet").filter("project_id = 2").first()
    name = "_".join(part for part in ("events", project["table_prefix"], project["project"]) if part)
    assert spark.table(f"`{project['db_name']}`.`{name}`").count() == 0


def test_profile_set_once(spark, folder):
    assert rows(users.profile_set_once(spark, folder), "id", "name", "value_json") == {(3, "points", "6"), (3, "city", '"X"')}


def test_profile_delete(spark, folder):
    assert rows(users.profile_delete(spark, folder), "id", "existed", "n_deletes") == {(3, True, 2), (9, False, 1)}


def test_a_run_of_anonymous_changes_reaches_one_user(spark, data_root, tmp_path_factory):
    """Most records of this log name only one device. All but two of each run stay out of the replay."""
    run = [record("profile_increment", "dev-5", properties={"points": 1})] * 200
    log = [*run, record("track_signup", "login-7", event="SignUp", user_id=7, original_id="dev-5"), *run]
    base = make_folder(spark, str(tmp_path_factory.mktemp("run")), log_rows(log), f"{data_root}/sf0.001", STORED_USERS)
    assert rows(users.resolve_profile_id(spark, base).groupBy("resolved_id", "method").count(), "resolved_id", "method", "count") == {
        (3, "first_id", 200), (7, "first_id", 200),
    }
    table = {row["id"]: row for row in users.users_table(spark, base).collect()}
    assert 3 not in table
    assert (table[7]["points"], table[7]["age"], table[7]["first_id"], table[7]["source_pos"]) == (400.0, 40.0, "dev-5", "0_500")
    work = users.users(spark, base).p.work_dir
    steps = spark.read.parquet(f"{work}/users_full/steps-*")
    assert steps.filter("`like` is null and rtype = 'profile_increment'").count() <= 2 * 2 * 8
