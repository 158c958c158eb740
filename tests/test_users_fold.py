"""How the users fold stores its intermediate results."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tests.builders import log_rows, make_folder, record, user_row
from trackyard.operators.users_fold import fold_users, replay_records
from trackyard.plans import jobs
from trackyard.plans.users import users


def test_reached_rows_are_looked_up_once(spark, data_root, tmp_path):
    """Identity links come from the stored result of the lookup, not from a second search of the users table."""
    # Made-up record for the test.
    rows = log_rows([record("track_signup", "login-1", event="$SignUp", user_id=1, original_id="dev-1")])
    u = users(spark, make_folder(spark, str(tmp_path), rows, f"{data_root}/sf0.001", user_store=[user_row(2, "dev-1")]))
    write, read_by = u.p.materializer("fold"), {}

    def materialize(df, name):
        read_by[name] = df.inputFiles()
        return write(df, name)

    snapshot, _ = fold_users(u.snapshot0, replay_records(u.p.records), ids_only=False, partitions=2, at=u.p.run_time, materialize=materialize)
    assert [r["id"] for r in snapshot.collect()] == [1]
    assert any("user_store" in file for file in read_by["touched"])
    assert not any("user_store" in file for file in read_by["edges"])


def test_rows_per_log_record_are_never_broadcast(spark, data_root):
    """Joins by log position are shuffled at any size, so the driver never holds a row per log record."""
    u = users(spark, f"{data_root}/sf0.001")
    write, plans = u.p.materializer("shuffled"), {}

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    def materialize(df, name):
        plans[name] = plan(df)
        return write(df, name)

    _, outcomes = fold_users(u.snapshot0, replay_records(u.p.records), ids_only=False, partitions=2, at=u.p.run_time, materialize=materialize)
    unknown = outcomes.filter("method = 'unknown_user'").select(F.col("rec_pos").alias("source_pos"))
    plans["rejects"] = plan(jobs.rejects(u.p, unknown))
    for name in ("snapshot", "outcomes", "rejects"):
        assert re.search(r"SortMergeJoin \[(rec|source)_pos", plans[name]), name
        assert not re.search(r"BroadcastHashJoin \[(rec|source)_pos", plans[name]), name
