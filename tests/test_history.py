"""Histories of users: every version, and the chain of devices merged into an account."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import Window, functions as F

from tests.builders import T0, log_rows, make_folder, record, user_row
from tests.model import run_model
from tests.test_random_logs import STORED, random_log
from tests.test_users import _model_inputs
from trackyard.plans import jobs, users
from trackyard.streaming import streams

# Made-up records. Repeated identity writes come before and after a delete.
SEEN = record("track", "dev-1", event="View", user_id=1, properties={"$is_login_id": False})
LOG = [
    SEEN,
    SEEN,
    record("profile_set", user_id=1, properties={"age": 30, "other": 1}),
    record("profile_set", user_id=1, properties={"other": 2}),
    record("profile_set", user_id=1, properties={"age": "no number"}),
    record("profile_set", user_id=1, properties={"age": "neither"}),
    record("profile_delete", user_id=1),
    SEEN,
    SEEN,
    record("track_signup", "login-1", event="$SignUp", user_id=5, original_id="dev-1"),
    record("track_signup", "login-1", event="$SignUp", user_id=5, original_id="dev-1"),
    record("track_signup", "login-2", event="$SignUp", user_id=6, original_id="dev-1"),
]


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    stored = [user_row(9, "dev-9", None, age=1.0)]
    return make_folder(spark, str(tmp_path_factory.mktemp("history")), log_rows(LOG), f"{data_root}/sf0.001", stored)


def test_versions(spark, folder):
    found = defaultdict(list)
    rows = users.users_history(spark, folder).orderBy("id", "version").collect()
    for row in rows:
        found[row["id"]].append((row["source_pos"], row["deleted"], row["first_id"], row["second_id"], row["age"]))
    assert found == {
        1: [("0_100", False, "dev-1", None, None), ("0_102", False, "dev-1", None, 30.0), ("0_104", False, "dev-1", None, None),
            ("0_106", True, None, None, None), ("0_107", False, "dev-1", None, None), ("0_109", True, None, None, None)],
        5: [("0_109", False, "dev-1", "login-1", None), ("0_111", True, None, None, None)],
        6: [("0_111", False, "dev-1", "login-2", None)],
        9: [(None, False, "dev-9", None, 1.0)],
    }
    assert rows[0]["valid_from"] == T0.replace(tzinfo=None) and rows[0]["valid_to"] == rows[1]["valid_from"]
    assert rows[-1]["valid_from"] is rows[-1]["valid_to"] is None


def test_merge_chain(spark, folder):
    steps = users.merge_chain_report(spark, folder).orderBy("id", "step").collect()
    assert [tuple(row) for row in steps] == [
        (5, 1, 1, "0_109", "dev-1", 1, None),
        (6, 1, 1, "0_111", "dev-1", 5, "login-1"),
    ]


@pytest.mark.parametrize("seed", [6, 7])
def test_identities_over_time_equal_the_model(spark, data_root, tmp_path_factory, seed):
    base = make_folder(spark, str(tmp_path_factory.mktemp(f"versions{seed}")), log_rows(random_log(seed)),
                       f"{data_root}/sf0.001", user_store=STORED)
    stored, records = _model_inputs(spark, base)
    expect = defaultdict(list)
    for n in range(len(records) + 1):
        table, _ = run_model(stored, records[:n])
        position = records[n - 1]["source_pos"] if n else None
        for rid in set(table) | set(expect):
            state = (table[rid]["first_id"], table[rid]["second_id"]) if rid in table else None
            if not expect[rid] or expect[rid][-1][1] != state:
                expect[rid].append((position, state))
    found = defaultdict(list)
    for row in users.users_history(spark, base).orderBy("id", "version").collect():
        state = None if row["deleted"] else (row["first_id"], row["second_id"])
        if not found[row["id"]] or found[row["id"]][-1][1] != state:
            found[row["id"]].append((row["source_pos"], state))
    assert found == expect


def test_last_versions_are_the_users_table(spark, data_root):
    base = f"{data_root}/sf0.001"
    columns = ["id", "first_id", "second_id", *users.USER_OUTPUT_PROPERTIES]
    history = users.users_history(spark, base)
    newest = history.withColumn("newest", F.max("version").over(Window.partitionBy("id")))
    last = newest.filter("version = newest and not deleted").select(columns)
    table = users.users_table(spark, base).select(columns)
    assert last.exceptAll(table).isEmpty() and table.exceptAll(last).isEmpty()


def test_live_tables_sum_up_both_tables(spark, folder):
    # Events of dev-1 go to user 6, its last account; signups stay with the user they name.
    found = {row["id"]: row for row in streams.live_tables(spark, folder).collect()}
    assert {rid: (row["has_profile"], row["first_id"], row["n_events"]) for rid, row in found.items()} == {
        5: (False, None, 2),
        6: (True, "dev-1", 5),
        9: (True, "dev-9", 0),
    }


def test_projects_keep_their_own_settings(spark, data_root, tmp_path):
    """Made-up records of three tracked projects and one that nobody tracks."""
    log = [
        record("track", "dev-1", event="View", project_id=2),
        record("track_signup", "login", event="$SignUp", user_id=8, original_id="dev-1", project_id=3),
        record("track", "dev-1", event="View", project_id="7", user_id=1, properties={"$is_login_id": False, "age": 3}),
        record("track", "dev-1", event="View", project_id=99),
    ]
    base = make_folder(spark, str(tmp_path / "projects"), log_rows(log), f"{data_root}/sf0.001")
    rows = {row["source_pos"]: row for row in jobs.all_projects_events(spark, base).collect()}
    assert {position: (row["project_id"], row["user_id"]) for position, row in rows.items()} == {
        "0_100": (2, None), "0_101": (3, 8), "0_102": (7, 1)}
    assert (rows["0_102"]["time"] - rows["0_100"]["time"]).total_seconds() == 8 * 3600
    kept = spark.table("dw.k_users_kiosk")
    assert kept.columns == ["id", "first_id", "second_id", "source_pos"] and kept.first()["id"] == 1
