"""Random logs over a tiny id space, so merges, shared devices and deletes interleave heavily.

The distributed fold must equal the record-at-a-time model on every log, and
on logs of profile changes alone the closed-form fold (apply_mutations) must
give the model's property values.
"""

from __future__ import annotations

import json
import random
from decimal import Decimal

import pytest

from tests.builders import log_rows, make_folder, record, user_row
from tests.model import normalize, run_model
from tests.test_users import _model_inputs
from trackyard.plans import users

DEVICES = [f"dev-{i}" for i in range(6)]
LOGINS = [f"login-{i}" for i in range(4)]
USER_IDS = [11, 12, 13, 14, 15]
NAMES = ["age", "points", "tags", "city"]


def _value(rng: random.Random, name: str):
    if name == "tags":
        return rng.choice([["a"], ["b", "c"], [], "not-a-list"])
    if name == "city":
        return rng.choice(["X", "Y", 3])
    return rng.choice([1, 2, 5, 1.5, "7", None, True])


def random_log(seed: int, n: int = 240, profiles_only: bool = False) -> list:
    """A made-up log of n records drawn from a small id space."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        kind = rng.random()
        uid = rng.choice(USER_IDS)
        if profiles_only or kind < 0.45:
            t = rng.choice(["profile_set", "profile_set_once", "profile_increment", "profile_append", "profile_unset",
                            "profile_delete"])
            props = {k: _value(rng, k) for k in rng.sample(NAMES, rng.randint(1, 3))}
            if t == "profile_append":
                props = {"tags": rng.choice([["x"], ["y", "z"], "bad"])}
            if t == "profile_increment":
                props = {k: rng.choice([1, 2.5, -1, "3"]) for k in rng.sample(["age", "points"], 1)}
            with_id = profiles_only or rng.random() < 0.6
            dist = rng.choice(DEVICES + LOGINS)
            out.append(record(t, dist, properties=props, user_id=uid if with_id else None))
        elif kind < 0.85:
            login = rng.random() < 0.5
            dist = rng.choice(LOGINS if login else DEVICES)
            out.append(record("track", dist, event="View", user_id=uid, properties={"$is_login_id": login}))
        else:
            out.append(record("track_signup", rng.choice(LOGINS), event="$SignUp", user_id=uid,
                              original_id=rng.choice(DEVICES)))
    return out


STORED = [
    user_row(11, "dev-0", None, seq=1, age=30.0, d_city="X"),
    user_row(12, "dev-1", "login-1", seq=2, points=4.0, tags=["a"]),
    user_row(13, "dev-1", None, seq=3, gender="f"),
]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_log_matches_model(spark, data_root, tmp_path_factory, seed):
    base = make_folder(spark, str(tmp_path_factory.mktemp(f"rand{seed}")), log_rows(random_log(seed)),
                       f"{data_root}/sf0.001", user_store=STORED)
    stored, recs = _model_inputs(spark, base)
    table, resolved = run_model(stored, recs)
    snap = {r["id"]: r for r in users.users(spark, base).full[0].collect()}
    assert set(snap) == set(table)
    for rid, row in table.items():
        got = snap[rid]
        assert (got["first_id"], got["second_id"], got["source_pos"]) == (row["first_id"], row["second_id"], row["pos"])
        assert normalize(json.loads(got["props"])) == normalize(row["props"])
    got_res = {r["source_pos"]: (r["resolved_id"], r["method"]) for r in users.resolve_profile_id(spark, base).collect()}
    assert got_res == resolved


@pytest.mark.parametrize("seed", [4, 5])
def test_closed_form_fold_matches_model(spark, data_root, tmp_path_factory, seed):
    base = make_folder(spark, str(tmp_path_factory.mktemp(f"prof{seed}")),
                       log_rows(random_log(seed, profiles_only=True)), f"{data_root}/sf0.001", user_store=STORED)
    stored, recs = _model_inputs(spark, base)
    table, _ = run_model(stored, recs)
    expect = {}
    for rid, row in table.items():
        for name, text in row["props"].items():
            expect[(rid, name)] = json.loads(text, parse_float=Decimal)
    got = {}
    for r in users.apply_mutations(spark, base).collect():
        v = Decimal(repr(r["value_num"])) if r["value_num"] is not None else json.loads(r["value_json"], parse_float=Decimal)
        got[(r["id"], r["name"])] = v
    assert set(got) == set(expect)
    for k, v in expect.items():
        if isinstance(v, (int, Decimal)) and not isinstance(v, bool):
            assert float(got[k]) == float(v), k
        else:
            assert got[k] == v, k
