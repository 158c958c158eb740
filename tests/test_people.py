"""Cohort flags, profiles as of an event and erasure, against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tests.builders import T0, log_rows, make_folder, record, user_row
from trackyard.plans import jobs, people, users
from trackyard.plans.pipeline import pipeline

# Made-up records, at the positions 0_100, 0_101 and so on.
LOG = [
    record("track", "dev-1", event="View", user_id=1, properties={"$is_login_id": False}),
    record("profile_set", user_id=1, properties={"age": 30}),
    record("track", "dev-1", event="View", user_id=1, properties={"$is_login_id": False}),
    record("track", "dev-1", event="View"),
    record("track", event=None, user_id=1),
    record("profile_delete", user_id=1),
    record("track", event=None, user_id=1),
    record("profile_delete", user_id=8),
    record("track_signup", "login-5", event="SignUp", user_id=5, original_id="dev-9"),
    record("track", "login-5", event="View", user_id=5),
    record("track", "dev-1", event="View", user_id=1),
]


def stored_event(row_id, user_id, device="dev-9"):
    return (device, "track", "Old", T0 - timedelta(days=40), row_id, "8_1", T0, 1, user_id, date(2026, 8, 22), *[None] * 8)


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    stored = [user_row(9, "dev-9", None, age=1.0)]
    events = [stored_event("a", 9), stored_event("b", 1, "dev-0"), stored_event("c", None, "dev-0")]
    return make_folder(spark, str(tmp_path_factory.mktemp("people")), log_rows(LOG), f"{data_root}/sf0.001", stored, events)


def test_profiles_stand_as_at_arrival(spark, folder):
    found = people.events_with_profile(spark, folder).collect()
    assert Counter((row["source_pos"], row["user_id"], row["profile_id"], row["version"], row["age"]) for row in found) == Counter([
        ("8_1", 5, 9, 1, 1.0), ("8_1", 1, 1, None, None), ("8_1", None, None, None, None),
        ("0_100", 1, 1, 1, None), ("0_102", 1, 1, 2, 30.0), ("0_103", None, None, None, None),
        ("0_108", 5, 5, 1, 1.0), ("0_109", 5, 5, 1, 1.0), ("0_110", 1, 1, None, None),
    ])


def test_erasure(spark, folder):
    found = {tuple(row) for row in people.erase_deleted_users(spark, folder).collect()}
    assert found == {(1, 1, 3, 1, 2), (8, 1, 0, 0, 0)}
    p = pipeline(spark, folder)
    deletes = people.last_deletes(p, users.users(spark, folder).resolved_profiles())
    places = p.records.selectExpr("source_pos", "struct(seq, cast(partition as bigint) as partition, offset) as at")
    left = people.blanked(jobs.reject_log(spark, folder), places, deletes).collect()
    assert {row["source_pos"]: row["value"] is None for row in left} == {"0_104": True, "0_106": False}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_profiles_equal_a_search_through_the_history(spark, data_root, name):
    source = f"{data_root}/{name}"
    history = defaultdict(list)
    for row in people.profile_versions(users.users(spark, source)).collect():
        history[row["id"]].append(((row["w0"], row["w1"], row["w2"], row["w3"]), row["version"], row["deleted"]))
    expected = Counter()
    for row in pipeline(spark, source).events_table.collect():
        at = (0, 2**62) if row["stored"] else (1, row["seq"], *map(int, row["source_pos"].split("_")))
        last = max((version for version in history[row["old_user_id"]] if version[0] <= at), default=(None, None, True))
        expected[row["source_pos"], row["time"], row["old_user_id"], None if last[2] else last[1]] += 1
    found = people.events_with_profile(spark, source).select("source_pos", "time", "profile_id", "version").collect()
    assert Counter(map(tuple, found)) == expected


def test_cohort_flags(spark):
    start = date(2026, 10, 1)
    rows = [
        (1, 0, "track", "View"), (1, 1, "track", "View"), (1, 2, "track_signup", "SignUp"), (1, 2, "track", "PayOrder"), (1, 7, "track", "View"),
        (2, 3, "track_signup", "SignUp"), (2, 11, "track", "PayOrder"),
        (3, 28, "track_signup", "SignUp"), (3, 31, "track", "PayOrder"), (4, 30, "track", "View"),
    ]
    events = spark.createDataFrame(
        [(user, start + timedelta(days=day), kind, event) for user, day, kind, event in rows], "user_id long, day date, type string, event string")
    known = spark.createDataFrame([(1, "a", 7), (2, None, 7), (3, "c", 7), (4, "d", 7), (5, None, 7)], "id long, second_id string, retained_day1 long")
    flags = people.cohort_flags(known, events, date(2026, 10, 31))
    assert {row["id"]: tuple(row)[3:] for row in flags.collect()} == {
        1: (0, 1, 1, 1, 0, 0), 2: (1, 0, 0, 0, 0, 1), 3: (0, 0, None, 0, 1, None), 4: (0, None, None, None, None, None),
        5: (1, None, None, None, None, None),
    }
    replaced = people.with_flags(known, flags)
    assert replaced.columns.count("retained_day1") == 1 and {row["retained_day1"] for row in replaced.collect()} == {0, 1, None}
