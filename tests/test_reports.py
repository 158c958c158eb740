"""Reports checked against brute-force computations on collected rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from trackyard.plans.pipeline import pipeline


def test_lag_quantiles_within_rank_bound(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lags: dict = {}
    for r in pipeline(spark, folder).log_event_rows.select(
            "date", (F.unix_millis("log_ts") - F.col("time_ms")).alias("lag")).collect():
        lags.setdefault(r["date"], []).append(r["lag"])
    for r in reports_lag(spark, folder):
        values = sorted(lags[r["date"]])
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def reports_lag(spark, folder):
    from trackyard.plans import inspect

    return inspect.lag_quantiles_approx(spark, folder).collect()


def test_events_table_is_stored_rows_plus_one_row_per_event_position(spark, data_root):
    from trackyard.plans import jobs

    folder = f"{data_root}/sf0.01"
    p = pipeline(spark, folder)
    table = jobs.events_table(spark, folder)
    positions = p.events_branch.select("source_pos").distinct().count()
    assert table.count() == p.tables.event_store.count() + positions
    assert table.filter(F.col("row_id").isNull()).count() == 0
