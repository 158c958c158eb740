"""Daily loads onto lasting tables: right counts, later sessions go on, finished days stay as they are."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.builders import T0, TOPIC, make_folder, record, user_row
from trackyard.plans import jobs, users
from trackyard.plans.daily import daily_tables, ledger, load_day, load_days
from trackyard.plans.pipeline import pipeline

SCHEMA = "topic STRING, partition INT, offset BIGINT, log_ts TIMESTAMP, value STRING"
# Made-up records. Days begin at 16:00 UTC in the project's zone, so the second record arrives on 2 October.
FIRST = [
    (TOPIC, 0, 1, T0, record("track", "dev-1", event="View", user_id=1)),
    (TOPIC, 0, 2, T0 + timedelta(hours=16), record("track", "dev-1", event="View")),
    (TOPIC, 0, 2, T0 + timedelta(hours=16), record("track", "dev-1", event="View")),
    (TOPIC, 0, 3, T0 + timedelta(hours=17), "broken"),
]
LATER = [
    (TOPIC, 0, 4, T0 + timedelta(hours=60), record("track_signup", "login-7", event="SignUp", user_id=7, original_id="dev-1")),
    (TOPIC, 0, 5, T0 + timedelta(hours=61), record("profile_increment", "login-7", properties={"points": 2})),
]
COUNTS = [(date(2026, 10, 1), 1, 1, 0, 0, 1, 1), (date(2026, 10, 2), 2, 1, 0, 1, 2, 1), (date(2026, 10, 3), 2, 1, 2, 0, 3, 1)]


def same(left, right) -> bool:
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_days_extend_lasting_tables(spark, data_root, tmp_path):
    base, root = str(tmp_path / "tables"), str(tmp_path / "lasting")
    make_folder(spark, base, FIRST, f"{data_root}/sf0.001", [user_row(1, "dev-1", points=3.0)])
    assert sorted(map(tuple, ledger(load_days(pipeline(spark, base), root)).collect())) == COUNTS[:2]
    spark.createDataFrame(LATER, SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/track_log.parquet")
    # A new run finds the tables and loads the new day only.
    p = pipeline(spark, base)
    state = load_days(p, root)
    assert sorted(map(tuple, ledger(state).collect())) == COUNTS
    columns = ["source_pos", "distinct_id", "event", "time", "date", "user_id"]
    people = ["id", "first_id", "second_id", "points"]

    def equal_to_the_batch_job() -> bool:
        read = daily_tables(p, root)
        return same(read.events_view().select(columns), jobs.events_table(spark, base).select(columns)) and same(
            read.users_view().select(people), users.users_table(spark, base).select(people))

    assert equal_to_the_batch_job()
    load_day(state, p.tables.raw_log(), date(2026, 10, 2))
    assert equal_to_the_batch_job() and ledger(state).count() == 3
    with pytest.raises(ValueError):
        load_day(state, p.tables.raw_log(), date(2026, 9, 1))
