"""Properties across merges and deletes, folded from hand-written stretches."""

from __future__ import annotations

import json

from trackyard.operators.stretches import fold_properties, placed

STRETCH = "id BIGINT, root BIGINT, first_step BIGINT, step BIGINT, w0 BIGINT, w1 BIGINT, w2 BIGINT, w3 BIGINT"
CHANGE = "id BIGINT, rtype STRING, o0 BIGINT, o1 BIGINT, o2 BIGINT, o3 BIGINT, payload STRING"


def test_merged_values_win_and_deleted_ones_go(spark):
    """User 2's row is merged into user 1 at time 10; user 3 is deleted at time 5 and written again."""
    def change(user, kind, at, **props):
        return user, kind, 1, at, 0, 0, json.dumps({k: json.dumps(v) for k, v in props.items()})

    stored = spark.createDataFrame(
        [(1, '{"age":"30","city":"\\"X\\""}'), (3, '{"age":"1"}'), (4, '{"age":"7"}')], "id BIGINT, props STRING")
    changes = spark.createDataFrame([
        change(2, "profile_set", 1, age=40),
        change(2, "profile_increment", 2, points=1.5),
        change(1, "profile_increment", 3, points=100),
        change(1, "profile_increment", 11, age=2, points=1, city=5),
        change(1, "profile_set_once", 12, age=0, name="A"),
        change(2, "profile_set", 13, age=99),
        change(3, "profile_set", 4, city="Y"),
        change(3, "profile_increment", 6, age=5),
        change(4, "profile_unset", 1, age=None),
    ], CHANGE)
    start = (-1, -1, -1, -1)
    stretches = spark.createDataFrame([
        (1, 1, 0, 0, *start), (2, 1, 1, 1, *start), (1, 1, 0, 2, 1, 10, 0, 0), (2, 2, 0, 0, 1, 10, 0, 0),
        (3, None, None, None, *start), (3, 3, 0, 0, 1, 5, 0, 0),
    ], STRETCH)
    rows = fold_properties(stored, changes, stretches).collect()
    got = {r["id"]: {k: json.loads(v) for k, v in json.loads(r["props"]).items()} for r in rows}
    assert got == {1: {"age": 42, "points": 2.5, "city": "X", "name": "A"}, 2: {"age": 99}, 3: {"age": 5}}


def test_user_deleted_many_times_costs_no_more_per_change(spark):
    """Every change of a user meets one stretch, not the list of all."""
    n = 2_000
    order = "named_struct('o0', 1L, 'o1', {}, 'o2', 0L, 'o3', 0L)"
    changes = spark.range(n).selectExpr("7L AS id", "'profile_set' AS type", f"{order.format('id * 2 + 1')} AS ord", "'{}' AS payload")
    stretches = spark.range(n).selectExpr("7L AS id", "7L AS root", "id AS first_step", "id AS step", "1L AS w0", "id * 2 AS w1", "0L AS w2", "0L AS w3")
    found = placed(changes, stretches)
    assert found.filter("step * 2 + 1 = ord.o1 AND root = 7").count() == n
    assert "collect_list" not in found._jdf.queryExecution().toString()
