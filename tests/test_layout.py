"""Bucketed tables: every row lies in the file of its bucket, and work on the key moves no rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from trackyard.plans.layout import LAYOUT, bucket, hash_layout, lay_out, stored_in_buckets
from trackyard.plans.pipeline import pipeline


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_rows_lie_in_the_file_of_their_bucket(spark, data_root):
    p = pipeline(spark, f"{data_root}/sf0.001")
    for base, store in (("events", p.event_store), ("users", p.user_store)):
        table = stored_in_buckets(p, base)
        in_file = F.regexp_extract(F.col("_metadata.file_name"), r"_(\d+)\.c\d+", 1).cast("int")
        assert table.where(~in_file.eqNullSafe(bucket(*LAYOUT[base]))).isEmpty()
        assert table.exceptAll(store).isEmpty() and store.exceptAll(table).isEmpty()


def test_work_on_the_key_needs_no_exchange(spark, data_root, tmp_path):
    users = stored_in_buckets(pipeline(spark, f"{data_root}/sf0.001"), "users")
    visits = spark.createDataFrame([(1, "a"), (None, "b"), (1, "c")], "id BIGINT, page STRING")
    visits = lay_out(visits, "visits_in_buckets", str(tmp_path / "visits"), *LAYOUT["users"])
    assert visits.count() == 3
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Exchange" not in plan_of(users.join(visits, "id"))
        assert "Exchange" not in plan_of(users.groupBy("id").count())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_every_stored_row_has_a_bucket(spark, data_root):
    p = pipeline(spark, f"{data_root}/sf0.001")
    rows = hash_layout(spark, f"{data_root}/sf0.001")
    found = {r["table_name"]: (r["n"], r["low"] >= 0, r["high"]) for r in rows.groupBy("table_name").agg(
        F.count("bucket").alias("n"), F.min("bucket").alias("low"), F.max("bucket").alias("high")).collect()}
    assert found == {"events": (p.event_store.count(), True, 47), "users": (p.user_store.count(), True, 11)}
