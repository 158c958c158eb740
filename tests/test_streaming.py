"""Streams over a log cut into micro-batches end equal to the batch jobs, and replays change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame, functions as F

from trackyard.plans import jobs, users
from trackyard.plans.pipeline import pipeline
from trackyard.sources.log import BLOCK_OFFSETS, offset_ranges, outside_ranges
from trackyard.streaming import streams


def _same(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def cut_folder(spark, data_root, tmp_path_factory):
    """The sf0.01 tables with the log cut into three files along arrival order."""
    src = f"{data_root}/sf0.01"
    base = str(tmp_path_factory.mktemp("cut"))
    for t in ("column_catalog", "tracked_projects", "log_commits", "user_store", "event_store"):
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{base}/{t}.parquet")
    log = spark.read.parquet(f"{src}/track_log.parquet")
    ts = [r[0] for r in log.select(F.percentile_approx("log_ts", [0.33, 0.66], 10000)).collect()][0]
    parts = [log.filter(F.col("log_ts") < ts[0]), log.filter((F.col("log_ts") >= ts[0]) & (F.col("log_ts") < ts[1])),
             log.filter(F.col("log_ts") >= ts[1])]
    out = f"{base}/track_log.parquet"
    for i, part in enumerate(parts):
        tmp = f"{base}/_slice{i}"
        part.coalesce(1).write.parquet(tmp)
        name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.makedirs(out, exist_ok=True)
        os.replace(f"{tmp}/{name}", f"{out}/slice-{i}.parquet")
        os.utime(f"{out}/slice-{i}.parquet", (1_000_000 + i * 100, 1_000_000 + i * 100))
    return base


def test_stream_equals_batch(spark, cut_folder):
    state = streams.ingest(spark, cut_folder, "cut", max_files_per_trigger=1)
    assert state.committed().count() == 3
    ev_cols = ["source_pos", "distinct_id", "type", "event", "time", "date", "user_id", "amount"]
    assert _same(state.events_view().select(*ev_cols), jobs.events_table(spark, cut_folder).select(*ev_cols))
    us_cols = ["id", "first_id", "second_id", "age", "points", "tags", "d_city"]
    assert _same(state.users_view().select(*us_cols), users.users_table(spark, cut_folder).select(*us_cols))
    assert _same(state.rejects_view(), jobs.reject_log(spark, cut_folder))


def test_replay_and_restart_change_nothing(spark, cut_folder):
    state = streams.ingest(spark, cut_folder, "cut", max_files_per_trigger=1)
    before_ev = state.events_view().collect()
    before_us = state.users_view().collect()
    # Replay the middle batch from its recorded input, as a retry after a failure would.
    batch = spark.read.parquet(f"{cut_folder}/track_log.parquet/slice-1.parquet")
    state.process(batch, 1)
    # Restart from the checkpoint: nothing new to read.
    again = streams.ingest(spark, cut_folder, "cut", max_files_per_trigger=1)
    assert sorted(map(tuple, again.events_view().collect()), key=str) == sorted(map(tuple, before_ev), key=str)
    assert sorted(map(tuple, again.users_view().collect()), key=str) == sorted(map(tuple, before_us), key=str)


def test_hourly_stream_equals_batch_count(spark, cut_folder):
    got = streams.stream_hourly_activity(spark, cut_folder)
    ev = pipeline(spark, cut_folder).events_branch
    expect = ev.groupBy(F.window(F.timestamp_millis("time_ms"), "1 hour").start.alias("window_start"), "event").agg(
        F.count("*").alias("n_events"), F.count_distinct("user_id").alias("n_users"))
    assert _same(got, expect)


def test_offset_ranges_merge_and_cover_exactly(spark):
    """Batches that overlap, leave a gap, fill it later and cross a block."""
    edge = BLOCK_OFFSETS - 1
    batches = [[1, 2, 3, 7], [3, 4, 8, edge, edge + 1], [5, 6]]
    ranges, seen = None, set()
    for offsets in batches:
        log = spark.createDataFrame([("t", 0, offset) for offset in offsets], "topic STRING, partition INT, offset BIGINT")
        if ranges is not None:
            assert {row["offset"] for row in outside_ranges(log, ranges).collect()} == set(offsets) - seen
        ranges = offset_ranges(log, ranges)
        seen |= set(offsets)
    found = sorted((row["first"], row["last"]) for row in ranges.collect())
    assert found == [(1, 8), (edge, edge), (edge + 1, edge + 1)]
    other = spark.createDataFrame([("t", 1, 5), ("u", 0, 5), ("t", 0, 9)], "topic STRING, partition INT, offset BIGINT")
    assert outside_ranges(other, ranges).count() == 3
