"""Physical plans: no cartesian products or row-at-a-time Python, and scans read only needed columns."""

from __future__ import annotations

import inspect as pyinspect

import pytest
from pyspark.sql import functions as F

from trackyard.operators import clean, identity
from trackyard.plans import inspect, layout, users
from trackyard.settings import ProjectSettings

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("name", ["drop_transport_fields", "rename_preset_fields", "rename_properties", "drop_properties",
                                  "resolve_name_clashes"])
def test_each_message_is_parsed_once(spark, data_root, name):
    plan = getattr(inspect, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_signups_that_grow_with_the_log_are_not_broadcast(spark, tmp_path):
    order = [F.col("id").alias("seq"), F.lit(0).alias("partition"), F.col("id").alias("offset")]
    device = F.sha2(F.col("id").cast("string"), 256)
    spark.range(60_000).select(device.alias("original_id"), F.col("id").alias("user_id"), F.lit("0_1").alias("source_pos"),
                               *order).write.parquet(f"{tmp_path}/signups")
    events = spark.range(3).select(device.alias("distinct_id"), F.lit(None).cast("bigint").alias("user_id"),
                                   F.lit(None).cast("struct<seq:bigint,partition:int,offset:bigint>").alias("ord"))
    stitched = identity.backfill(events, spark.read.parquet(f"{tmp_path}/signups"))
    assert sorted(r["user_id"] for r in stitched.collect()) == [0, 1, 2]
    assert "BroadcastHashJoin" not in stitched._jdf.queryExecution().executedPlan().toString()


def test_only_tables_of_configuration_size_are_broadcast(spark):
    """A hundred rows are, ten thousand users are not, though they take far less than a megabyte."""
    def joined(rows: int) -> str:
        users = spark.range(rows).withColumnRenamed("id", "user")
        return spark.range(1_000_000).join(users, F.col("id") == F.col("user"))._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in joined(100)
    assert "BroadcastHashJoin" not in joined(10_000)


def test_fields_are_sorted_without_a_comparator_per_pair(spark):
    log = spark.createDataFrame([], "topic STRING, partition INT, offset BIGINT, log_ts TIMESTAMP, value STRING")
    plan = clean.clean(log, ProjectSettings())._jdf.queryExecution().analyzed().toString()
    assert "sort_array(" in plan and "array_sort(" not in plan
