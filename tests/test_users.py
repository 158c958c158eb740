"""Identity stitching and profile changes: hand-written cases and a sequential model."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.builders import log_rows, make_folder, record, user_row
from tests.model import normalize, run_model
from trackyard.operators.users_fold import replay_records, snapshot_from_store
from trackyard.plans import jobs, users
from trackyard.plans.pipeline import Pipeline, pipeline

# Made-up identities: devices dev-*, logins login-*, user ids below 1000.
STORED_USERS = [
    user_row(101, "dev-A", None, seq=1, age=20.0, d_city="Alpha"),
    user_row(102, "dev-B", None, seq=2, age=30.0),
    user_row(201, "dev-S", None, seq=3, d_city="Shared"),
    user_row(301, "dev-P", "login-P", seq=4, tags=["a"], points=5.0),
]

LOG = [
    # A tracked event without a login flag stores the event but writes no identity.
    record("track", "dev-N", event="View", user_id=900),
    # A signup from a device nobody has seen creates a user with both ids.
    record("track_signup", "login-new", event="$SignUp", user_id=700, original_id="dev-new"),
    # One account, two devices: the later device's row is merged last.
    record("track_signup", "login-U", event="$SignUp", user_id=500, original_id="dev-A"),
    record("track_signup", "login-U", event="$SignUp", user_id=500, properties={"original_id": "dev-B"}),
    # One device, two accounts: events of dev-S before the second signup go to the second account.
    # These events carry no login flag, so they write no identity between the signups.
    record("track", "dev-S", event="View", user_id=201),
    record("track_signup", "login-1", event="$SignUp", user_id=601, original_id="dev-S"),
    record("track", "dev-S", event="View", user_id=201),
    record("track_signup", "login-2", event="$SignUp", user_id=602, original_id="dev-S"),
    record("track", "dev-S", event="Later", user_id=201),
    # Profile folds: increment 2 then set-once 9 gives 2; set 5, unset, set-once 9, increment 1 gives 10.
    record("profile_increment", "login-P", properties={"x": 2}),
    record("profile_set_once", "login-P", properties={"x": 9}),
    record("profile_set", "login-P", properties={"y": 5}),
    record("profile_unset", "login-P", properties={"y": True}),
    record("profile_set_once", "login-P", properties={"y": 9}),
    record("profile_increment", "login-P", properties={"y": 1}),
    # Lists: stored [a], append [b] gives [b] (replace) or [a, b] (concat).
    record("profile_append", "login-P", properties={"tags": ["b"]}),
    # A record whose id nobody knows is refused.
    record("profile_set", "nobody", properties={"age": 1}),
    # The same payload at two offsets gives two event rows.
    record("track", "dev-twice", event="Same", user_id=800),
    record("track", "dev-twice", event="Same", user_id=800),
]


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("users"))
    rows = log_rows(LOG)
    rows.append(rows[-1])  # a redelivery of the last position
    return make_folder(spark, base, rows, f"{data_root}/sf0.001", user_store=STORED_USERS)


def _users(spark, folder):
    return {r["id"]: r for r in users.users_table(spark, folder).collect()}


def test_signup_identities(spark, folder):
    u = _users(spark, folder)
    assert 900 not in u  # no login flag: no identity write
    assert (u[700]["first_id"], u[700]["second_id"]) == ("dev-new", "login-new")
    assert (u[500]["first_id"], u[500]["second_id"]) == ("dev-B", "login-U")
    assert u[500]["age"] == 30.0 and u[500]["d_city"] == "Alpha"
    assert 101 not in u and 102 not in u


def test_anonymous_write_between_signups(spark, data_root, tmp_path_factory):
    """A flagged anonymous event re-creates the device row; the next signup on that device takes it."""
    log = [
        record("track_signup", "login-1", event="$SignUp", user_id=601, original_id="dev-S"),
        record("track", "dev-S", event="View", user_id=201, properties={"$is_login_id": False}),
        record("track_signup", "login-2", event="$SignUp", user_id=602, original_id="dev-S"),
    ]
    base = make_folder(spark, str(tmp_path_factory.mktemp("between")), log_rows(log), f"{data_root}/sf0.001",
                       user_store=[user_row(201, "dev-S", None, seq=3, d_city="Shared")])
    u = _users(spark, base)
    assert 201 not in u
    assert (u[601]["first_id"], u[601]["d_city"]) == ("dev-S", "Shared")
    assert (u[602]["first_id"], u[602]["second_id"], u[602]["d_city"]) == ("dev-S", "login-2", None)


def test_profile_folds(spark, folder):
    vals = {(r["id"], r["name"]): r for r in users.apply_mutations(spark, folder).collect()}
    assert vals[(301, "x")]["value_num"] == 2.0
    assert vals[(301, "y")]["value_num"] == 10.0
    assert json.loads(vals[(301, "tags")]["value_json"]) == ["b"]
    concat = {(r["id"], r["name"]): r["items"] for r in users.profile_append_concat(spark, folder).collect()}
    assert concat[(301, "tags")] == ["a", "b"]
    assert _users(spark, folder)[301]["tags"] == ["b"]


def test_unknown_user_rejected(spark, folder):
    rej = {r["source_pos"]: r["reason"] for r in jobs.reject_log(spark, folder).collect()}
    assert rej["0_116"] == "unknown_user"
    res = {r["source_pos"]: r["method"] for r in users.resolve_profile_id(spark, folder).collect()}
    assert res["0_109"] == "second_id" and res["0_116"] == "unknown_user"


def test_events_rerun_adds_nothing(spark, folder):
    first = jobs.events_table(spark, folder).count()
    again = jobs.events_table(spark, folder).count()
    ev = jobs.events_table(spark, folder).filter(F.col("event") == "Same")
    assert first == again
    assert ev.count() == 2 and ev.select("row_id").distinct().count() == 2


def _model_inputs(spark, folder):
    p = pipeline(spark, folder)
    u = users.users(spark, folder)
    stored = [dict(id=r["id"], first_id=r["first_id"], second_id=r["second_id"], seq=r["w1"],
                   source_pos=r["source_pos"], props=json.loads(r["props"]))
              for r in snapshot_from_store(p.tables.user_store, [c for c, _ in u.stored_property_columns]).collect()]
    recs = sorted((r.asDict() for r in replay_records(p.records).collect()), key=lambda r: (r["o1"], r["o2"], r["o3"]))
    return stored, recs


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_fold_equals_sequential_model(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    stored, recs = _model_inputs(spark, folder)
    table, resolved = run_model(stored, recs)
    snap = {r["id"]: r for r in users.users(spark, folder).full[0].collect()}
    assert set(snap) == set(table)
    for rid, row in table.items():
        got = snap[rid]
        assert (got["first_id"], got["second_id"], got["source_pos"]) == (row["first_id"], row["second_id"], row["pos"])
        assert normalize(json.loads(got["props"])) == normalize(row["props"]), rid
    res = {r["source_pos"]: (r["resolved_id"], r["method"]) for r in users.resolve_profile_id(spark, folder).collect()}
    assert res == resolved


def test_ids_only_equals_model(spark, data_root):
    folder = f"{data_root}/sf0.01"
    stored, recs = _model_inputs(spark, folder)
    table, _ = run_model(stored, recs, ids_only=True)
    got = {r["id"]: r for r in users.project_ids_only(spark, folder).collect()}
    assert set(got) == set(table)
    for rid, row in table.items():
        assert (got[rid]["first_id"], got[rid]["second_id"]) == (row["first_id"], row["second_id"])


def test_write_users_equals_users_table_and_repeats(spark, folder):
    cols = ["id", "first_id", "second_id", "age", "points", "tags"]
    first = sorted(map(tuple, users.write_users(spark, folder).collect()), key=repr)
    again = sorted(map(tuple, users.write_users(spark, folder).collect()), key=repr)
    table = sorted(map(tuple, users.users_table(spark, folder).select(*cols).collect()), key=repr)
    assert first == again == table


def test_signups_alone_need_no_record_table(spark, folder):
    """A run of only the signups reads their envelopes and doesn't store all cleaned records first."""
    p = Pipeline(spark, folder, tag="signups")
    found = users.users_of(p).signups_only[1].filter(F.col("out") == "insert").select("id", "first_id", "second_id").collect()
    assert not hasattr(p, "_once_records")
    assert (700, "dev-new", "login-new") in [tuple(r) for r in found]
