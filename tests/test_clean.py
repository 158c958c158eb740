"""Cleaning rules on hand-written records, including broken and awkward ones."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import log_rows, make_folder, record
from trackyard.operators import clean as C
from trackyard.plans import inspect, jobs
from trackyard.plans.pipeline import pipeline

# Made-up records for the tests, covering every reject reason and key rule.
CASES = [
    ("broken", '{"distinct_id": "a", "type": "track"'),
    ("array", "[1, 2]"),
    ("dupkeys", '{"distinct_id": "a", "distinct_id": "b", "type": "track", "time": 1, "project_id": 2, "properties": {}}'),
    ("nested_dup", record("track", event="E", properties={"x": 1}).replace('"x": 1', '"x": 1, "x": 2')),
    ("bom", "﻿" + record("track", event="E")),
    ("blank", "   "),
    ("tombstone", None),
    ("padded", "  " + record("track", "dev-pad", event="E") + "  "),
    ("no_event", record("track")),
    ("profile_no_event", record("profile_set", properties={"Age": 3}, user_id=7)),
    ("no_distinct", json.dumps({"type": "track", "event": "E", "time": 1, "project_id": 2, "properties": {}})),
    ("props_string", json.dumps({"distinct_id": "a", "type": "track", "event": "E", "time": 1, "project_id": 2,
                                 "properties": "x"})),
    ("bad_project", record("track", event="E", project_id="abc")),
    ("other_project", record("track", event="E", project_id=3)),
    ("numeric_id", record("track", 42, event="E")),
    ("text_time", record("track", event="E", time="2026-10-01")),
    ("digit_time", record("track", event="E", time="1790000000000")),
    ("item", record("item_set", event="E")),
    ("upper_type", record("Track", event="E")),
    ("keys", record("track", event="E", properties={
        "$os": "iOS", "a$b": 1, "recv_time": 5, "email": "x@example.invalid", "$email": "y@example.invalid",
        "Email": "z"})),
    ("clash", record("track", event="E", properties={"user_id": 9, "$a": "dollar", "d_a": "plain", "Age": 1, "age": 2})),
    ("time_a", record("track", event="E", time=1704124800000)),
    ("time_b", record("track", event="E", time=1704124799999)),
    ("signup_no_orig", record("track_signup", "u-1", event="$SignUp", user_id=11)),
    ("big_id", record("track", "dev-big", event="E", user_id=9007199254740993)),
]


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("clean"))
    rows = log_rows([v for _, v in CASES])
    return make_folder(spark, base, rows, f"{data_root}/sf0.001")


def _pos(name: str) -> str:
    return f"0_{100 + [n for n, _ in CASES].index(name)}"


def test_reject_reasons(spark, folder):
    got = {r["source_pos"]: r["reason"] for r in jobs.reject_log(spark, folder).collect()}
    expect = {
        "broken": "not_object", "array": "not_object", "dupkeys": "not_object", "nested_dup": "not_object",
        "bom": "not_object", "blank": "not_object", "tombstone": "not_object", "no_event": "missing_event",
        "no_distinct": "bad_envelope", "props_string": "bad_envelope", "bad_project": "bad_project_id",
        "text_time": "bad_time", "item": "unsupported_type", "upper_type": "unsupported_type",
        "signup_no_orig": "incomplete_signup",
    }
    assert got == {_pos(k): v for k, v in expect.items()}


def test_accepted_and_dropped(spark, folder):
    outcome = {r["source_pos"]: r["outcome"] for r in inspect.filter_project(spark, folder).collect()}
    assert outcome[_pos("other_project")] == "dropped"
    assert outcome[_pos("profile_no_event")] == "kept"
    assert outcome[_pos("padded")] == "kept"
    routes = {r["source_pos"]: r["route"] for r in inspect.route_by_type(spark, folder).collect()}
    assert routes[_pos("profile_no_event")] == "users"
    assert routes[_pos("digit_time")] == "events"
    assert routes[_pos("signup_no_orig")] == "events_and_users"


def test_coerce(spark, folder):
    rows = {r["source_pos"]: r for r in inspect.coerce_envelope(spark, folder).collect()}
    assert rows[_pos("numeric_id")]["distinct_id"] == "42"
    assert rows[_pos("digit_time")]["time_ms"] == 1790000000000
    assert rows[_pos("text_time")]["time_ms"] is None


def test_property_key_rules(spark, folder):
    rows = inspect.drop_properties(spark, folder).filter(F.col("source_pos") == _pos("keys")).collect()
    got = {r["key"]: (r["outcome"], r["new_key"]) for r in rows}
    assert got == {
        "$os": ("renamed", "d_os"), "a$b": ("renamed", "ad_b"), "recv_time": ("renamed", "d_receive_time"),
        "email": ("dropped", None), "$email": ("renamed", "d_email"), "Email": ("kept", "Email"),
    }


def test_name_clashes(spark, folder):
    rows = inspect.resolve_name_clashes(spark, folder).filter(F.col("source_pos") == _pos("clash")).collect()
    got = {r["name"]: (r["winner_key"], r["value_json"]) for r in rows}
    assert got["user_id_"] == ("user_id", "9")
    assert got["d_a"] == ("$a", '"dollar"')
    assert got["age"] == ("Age", "1")
    # The envelope is intact: no user_id field was written from the properties.
    assert "user_id" not in got


def test_shift_and_date(spark, folder):
    t = {r["source_pos"]: r for r in inspect.project_events(spark, folder).collect()}
    a, b = t[_pos("time_a")], t[_pos("time_b")]
    assert a["time"] == datetime(2024, 1, 1, 8, 0, 0)
    assert a["date"] == date(2024, 1, 2)
    assert b["date"] == date(2024, 1, 1)


def test_parse_log_keeps_big_integers(spark, folder):
    rec = {r["offset"]: r["record"] for r in inspect.parse_log(spark, folder).collect()}
    assert 100 + [n for n, _ in CASES].index("padded") in rec
    assert all(json.loads(v) for v in rec.values())
    big = 100 + [n for n, _ in CASES].index("big_id")
    assert json.loads(rec[big])["user_id"] == 9007199254740993
    coerced = {r["source_pos"]: r["user_id"] for r in inspect.coerce_envelope(spark, folder).collect()}
    assert coerced[_pos("big_id")] == 9007199254740993


def test_cleaning_plan_is_jvm_only(spark, folder):
    """The cleaning stage runs without Python UDFs and without a cartesian product."""
    from trackyard.operators import clean as C

    p = pipeline(spark, folder)
    plan = C.clean(p.tables.log(), p.settings)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_reject_summary_counts_every_reject(spark, folder):
    total = sum(r["n_records"] for r in jobs.reject_summary(spark, folder).collect())
    assert total == jobs.reject_log(spark, folder).count()


def test_only_clashing_names_go_through_the_clash_rules(spark, folder):
    """Both ways to the flat fields agree, and a record without clashing or reserved names takes the short one."""
    p = pipeline(spark, folder)
    log = C.record_table(C.clean(p.log, p.settings)).select("source_pos", "flat")
    steps = C.fields_apart(C.clean(p.log, p.settings), p.settings).select(
        "source_pos", F.map_keys("apart").alias("short"), F.transform("resolved", lambda e: e["name"]).alias("long"))
    rows = {r["source_pos"]: r for r in steps.join(log.select("source_pos", F.map_keys("flat").alias("flat")), "source_pos").collect()}
    plain, clash = rows[_pos("digit_time")], rows[_pos("clash")]
    assert sorted(plain["short"]) == sorted(plain["long"]) == sorted(plain["flat"])
    assert clash["short"] is None
    assert sorted(clash["flat"]) == sorted(clash["long"])


def test_clash_rules_cost_other_records_nothing(spark, folder):
    """Rows aren't copied from one projection to the next for clash rules that nearly none of them needs."""
    p = pipeline(spark, folder)

    def projections(df) -> int:
        return df._jdf.queryExecution().executedPlan().toString().count("Project [")

    cleaned = C.clean(p.log, p.settings)
    assert projections(cleaned.select("flat")) <= projections(C.fields_apart(cleaned, p.settings).select("apart")) + 1


def test_json_nulls_are_left_out_but_text_null_stays(spark, data_root, tmp_path):
    log = [record("profile_set", "a", properties={"x": None, "y": "null", "z": 1}), record("profile_set", "b", properties={"y": "null"}),
           record("profile_unset", "c", properties={"x": None}), record("profile_set", "d", properties={"email": "made up", "z": 1})]
    p = pipeline(spark, make_folder(spark, str(tmp_path), log_rows(log), f"{data_root}/sf0.001"))
    rows = C.clean(p.log, p.settings).select("distinct_id", F.array_sort(F.map_keys("payload")).alias("names")).collect()
    assert {r["distinct_id"]: r["names"] for r in rows} == {"a": ["y", "z"], "b": ["y"], "c": ["x"], "d": ["z"]}


def test_only_messages_that_may_be_refused_keep_their_text(spark, data_root, tmp_path):
    log = [record("track", "a", event="Buy"), record("profile_set", "b", properties={"x": 1}), "{broken"]
    p = pipeline(spark, make_folder(spark, str(tmp_path), log_rows(log), f"{data_root}/sf0.001"))
    assert {r["source_pos"]: r["value"] for r in p.records.collect()} == {"0_100": None, "0_101": log[1], "0_102": log[2]}


def test_messages_are_cleaned_in_all_partitions(spark, data_root):
    """However few bytes they take, messages are spread over the cores before they are cleaned."""
    log = pipeline(spark, f"{data_root}/sf0.001").log
    assert log.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
