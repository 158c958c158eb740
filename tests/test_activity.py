"""Activity reports against plain Python over the same event rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest

from trackyard.plans import activity
from trackyard.plans.pipeline import pipeline
from trackyard.plans.users import users

SHIFT = timedelta(hours=16)  # stored times lie 8 hours back, and the zone is 8 hours ahead


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def by_user(spark, folder):
    rows = defaultdict(list)
    for row in pipeline(spark, folder).events_table.select("user_id", "time", "event", "type", "distinct_id").collect():
        if row["user_id"] is not None:
            rows[row["user_id"]].append(row)
    return {user: sorted(own, key=lambda row: row["time"]) for user, own in rows.items()}


def test_sessions(spark, folder, by_user):
    expected = []
    for user, rows in by_user.items():
        own = [[rows[0]]]
        for before, row in zip(rows, rows[1:], strict=False):
            if row["time"] - before["time"] > timedelta(minutes=30):
                own.append([])
            own[-1].append(row)
        expected += [(user, s[0]["time"], s[-1]["time"], len(s), len({row["distinct_id"] for row in s})) for s in own]
    assert sorted(map(tuple, activity.user_sessions(spark, folder).collect())) == sorted(expected)


def test_funnel(spark, folder, by_user):
    took = defaultdict(list)
    for rows in by_user.values():
        reached, first = None, None
        for step, name in enumerate(activity.FUNNEL_STEPS, 1):
            times = [row["time"] for row in rows if row["event"] == name and (reached is None or row["time"] >= reached)]
            if not times:
                break
            reached = times[0]
            first = first or reached
            took[(first + SHIFT).date(), step].append((reached - first).total_seconds())
    found = {(row["start_date"], row["step"]): row for row in activity.purchase_funnel(spark, folder).collect()}
    assert len(found) == 4 * len({day for day, _ in found})
    for key, row in found.items():
        assert row["n_users"] == len(took[key])
        assert row["avg_seconds"] == (pytest.approx(sum(took[key]) / len(took[key])) if took[key] else None)


def test_retention(spark, folder, by_user):
    active, cohort = defaultdict(int), defaultdict(int)
    for rows in by_user.values():
        signups = [(row["time"] + SHIFT).date() for row in rows if row["type"] == "track_signup"]
        if signups:
            cohort[signups[0]] += 1
            for day in {(row["time"] + SHIFT).date() for row in rows}:
                if day >= signups[0]:
                    active[signups[0], (day - signups[0]).days] += 1
    found = activity.signup_retention(spark, folder).collect()
    assert {(row["signup_date"], row["day_n"]): row["n_active"] for row in found} == dict(active)
    assert all(row["cohort_size"] == cohort[row["signup_date"]] for row in found)


def test_channels(spark, folder):
    found = activity.channel_revenue(spark, folder).collect()
    payments = pipeline(spark, folder).events_table.filter("event = 'PayOrder'").select("amount").collect()
    assert sum(row["n_users"] for row in found) == users(spark, folder).users_table.count()
    assert sum(row["n_payments"] for row in found) == len(payments)
    assert sum(row["revenue"] for row in found) == pytest.approx(sum(row["amount"] or 0 for row in payments))
    assert len({row["channel"] for row in found}) == len(found)
