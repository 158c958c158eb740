"""Stored tables laid out in hash buckets by their key.

Spark knows which rows a bucket holds, so joins and aggregates on the key of such a
table move none of its rows between executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trackyard.plans.jobs import EVENT_KEY
from trackyard.plans.pipeline import Pipeline, pipeline

#: Key and number of buckets of both tables.
LAYOUT = {"events": (EVENT_KEY, 48), "users": (["id"], 12)}


def bucket(key: list[str], buckets: int) -> Column:
    """The bucket that Spark puts a row in; it depends on the key values alone."""
    return F.pmod(F.hash(*key), F.lit(buckets)).cast("int")


def lay_out(table: DataFrame, name: str, path: str, key: list[str], buckets: int) -> DataFrame:
    """Write a table in buckets to ``path``, name it ``name`` in the catalog and read it back.

    The rows are dealt over a multiple of the bucket count, at least the session's
    shuffle partitions. So each task writes one file of one bucket, and a large bucket
    is written by many tasks.
    """
    spark = table.sparkSession
    tasks = buckets * -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // buckets)
    rows = table.repartition(tasks, *key)
    rows.write.format("parquet").option("path", path).bucketBy(buckets, *key).sortBy(*key).saveAsTable(name, mode="overwrite")
    return spark.table(name)


def stored_in_buckets(p: Pipeline, base: str) -> DataFrame:
    """The stored ``events`` or ``users`` of a project in buckets, written once per run."""

    def write() -> DataFrame:
        db, name = p.settings.db_name, f"{p.settings.table_name(base)}_in_buckets"
        p.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{p.work_dir}/warehouse/{db}.db'")
        store = p.event_store if base == "events" else p.user_store
        return lay_out(store, f"`{db}`.`{name}`", f"{p.work_dir}/tables/{name}-{uuid.uuid4().hex}", *LAYOUT[base])

    return p.written(f"{base}_in_buckets", write)


def hash_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Lay both stored tables out in buckets and give the bucket of every row."""
    p = pipeline(spark, folder)
    row_keys = {"events": F.col("source_pos"), "users": F.col("id").cast("string")}
    events, users = (
        stored_in_buckets(p, base).select(F.lit(base).alias("table_name"), row_key.alias("row_key"), bucket(*LAYOUT[base]).alias("bucket"))
        for base, row_key in row_keys.items()
    )
    return events.unionByName(users)
