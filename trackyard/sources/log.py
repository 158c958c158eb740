"""The tracking log source: one row per message in the fixed transport schema.

In production the log is a Kafka topic (``format("kafka")``); for replay and
tests it is Parquet with the same five columns. Both are read with a declared
schema, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from trackyard.session import is_file

TRANSPORT_SCHEMA = "topic STRING, partition INT, offset BIGINT, log_ts TIMESTAMP, value STRING"
POSITION = ["topic", "partition", "offset"]


def read_log(spark: SparkSession, path: str, stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the log at ``path`` (a Parquet file or folder) as a batch or a stream."""
    if stream:
        reader = spark.readStream.schema(TRANSPORT_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if path.rstrip("/").endswith(".parquet") and is_file(spark, path):
            # A stream reads a folder; a single file is read through its folder and a name filter.
            folder, name = path.rstrip("/").rsplit("/", 1)
            reader = reader.option("pathGlobFilter", name)
            path = folder
        return reader.parquet(path).select(*[F.col(c) for c in ("topic", "partition", "offset", "log_ts", "value")])
    return spark.read.schema(TRANSPORT_SCHEMA).parquet(path)


def read_kafka(spark: SparkSession, servers: str, topic: str, stream: bool = True) -> DataFrame:
    """Read a Kafka topic into the transport schema (needs the Kafka connector on the classpath)."""
    reader = spark.readStream if stream else spark.read
    raw = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic).load()
    return raw.select(
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("log_ts"),
        F.col("value").cast("string").alias("value"),
    )


# Offsets per block of ``offset_ranges``; a range never crosses blocks, so ranges are joined block by block.
BLOCK_OFFSETS = 1_000_000
BLOCK = ["topic", "partition", "block"]


def with_block(log: DataFrame) -> DataFrame:
    """Add the block that each offset lies in."""
    return log.withColumn("block", F.floor(F.col("offset") / BLOCK_OFFSETS).cast("bigint"))


def offset_ranges(log: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Gapless offset ranges that cover the log's positions and all ``earlier`` ranges.

    A log without gaps takes one row per million messages, however many batches
    it came in.
    """
    ranges = with_block(log).select(*BLOCK, F.col("offset").alias("first"), F.col("offset").alias("last"))
    if earlier is not None:
        ranges = ranges.unionByName(earlier.select(*BLOCK, "first", "last"))
    by_offset = Window.partitionBy(*BLOCK).orderBy("first", "last")
    reached = F.max("last").over(by_offset.rowsBetween(Window.unboundedPreceding, -1))
    begins = ranges.withColumn("begins", F.when(F.col("first") <= reached + 1, 0).otherwise(1))
    numbered = begins.withColumn("number", F.sum("begins").over(by_offset.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*BLOCK, "number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("number")


def outside_ranges(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Messages whose position no range covers."""
    r = ranges.select(*[F.col(c).alias(f"r_{c}") for c in BLOCK], "first", "last")
    same_block = [F.col(c) == F.col(f"r_{c}") for c in BLOCK]
    covered = F.col("offset").between(F.col("first"), F.col("last"))
    return with_block(log).join(r, [*same_block, covered], "left_anti").drop("block")


def distinct_positions(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): a redelivered message counts once.

    Redeliveries are identical rows, so which copy survives does not matter. The
    shuffle is keyed on the full position, which never concentrates on one key.

    Messages are small to move but take long to clean. So the shuffle keeps all its
    partitions: merged by size, they would leave most cores idle while the last few
    are cleaned.
    """
    partitions = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return log.repartition(partitions, *POSITION).dropDuplicates(POSITION)
