"""Structured Streaming ingest: the batch operators applied per micro-batch.

Each micro-batch ``N`` writes its own folder of every table it produces
(``<root>/<table>/batch_id=N``) and finally a commit row. A replayed batch
overwrites exactly its own folders with the same content, because it reads
only state committed by batches before ``N``; a restart resumes from Spark's
checkpoint. Nothing is dropped as late: there is no watermark.

Readers see the union of committed batches:

* events: stored events plus every batch's new rows, with the last signup per
  device (from the signups table) applied to earlier events, so backfill
  reaches rows stored by earlier batches;
* users: the snapshot of the newest committed batch;
* rejects: every batch's refused messages.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from trackyard.operators import clean as C
from trackyard.operators import events as E
from trackyard.operators import identity as I
from trackyard.operators.clean import order_key
from trackyard.operators.users_fold import fold_users, replay_records, snapshot_from_store, typed_users
from trackyard.settings import ProjectSettings
from trackyard.sources.log import POSITION, distinct_positions, offset_ranges, outside_ranges, read_log


def read_batches(spark: SparkSession, path: str, below: int | None = None, committed: DataFrame | None = None) -> DataFrame | None:
    """Rows of the batch folders under ``path`` (batch ids below ``below``, committed only)."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    if below is not None:
        df = df.filter(F.col("batch_id") < F.lit(below))
    if committed is not None:
        df = df.join(committed.select("batch_id"), "batch_id", "left_semi")
    return df


class StreamState:
    """Folders of one stream's tables under ``root`` and the inputs the batches need."""

    def __init__(self, spark: SparkSession, root: str, settings: ProjectSettings, event_columns, user_columns,
                 event_store: DataFrame, user_store: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.settings = settings
        self.event_columns = event_columns
        self.user_columns = user_columns
        self.event_store = event_store
        self.user_store = user_store

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def committed(self, below: int | None = None) -> DataFrame | None:
        return read_batches(self.spark, self.path("committed"), below)

    def newest(self, table: str, below: int | None = None) -> DataFrame | None:
        """What the newest committed batch (below ``below``) wrote to a table that each batch writes whole."""
        done = self.committed(below)
        last = None if done is None else done.agg(F.max("batch_id")).first()[0]
        written = None if last is None else read_batches(self.spark, self.path(table))
        return None if written is None else written.filter(F.col("batch_id") == F.lit(last)).drop("batch_id")

    def write(self, df: DataFrame, table: str, batch_id: int) -> DataFrame:
        path = f"{self.path(table)}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # -- one micro-batch ----------------------------------------------------

    def new_messages(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Messages of the batch at positions no earlier batch processed."""
        fresh = distinct_positions(batch)
        seen = self.newest("offsets", batch_id)
        return fresh if seen is None else outside_ranges(fresh, seen)

    def users_snapshot(self, below: int | None = None) -> DataFrame:
        """The newest users snapshot; the stored table until a batch wrote one."""
        written = self.newest("users", below)
        return snapshot_from_store(self.user_store, [c for c, _ in self.user_columns]) if written is None else written

    def process(self, batch: DataFrame, batch_id: int, events: bool = True, users: bool = True) -> None:
        """Clean one micro-batch and write its rows of every table, then commit it."""
        cleaned = C.record_table(C.clean(self.new_messages(batch, batch_id), self.settings))
        records = C.profile_payload(self.write(cleaned, "records", batch_id))
        self.write(offset_ranges(records, self.newest("offsets", batch_id)), "offsets", batch_id)
        outcomes = None
        if users and self.settings.with_user_update:
            parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            at = records.agg(F.max("log_ts")).collect()[0][0]
            _, outcomes = fold_users(
                self.users_snapshot(batch_id), replay_records(records), ids_only=self.settings.ids_only, partitions=parts, at=at,
                materialize=lambda df, name: self.write(df, "users" if name == "snapshot" else f"_fold_{name}", batch_id),
            )
        if events:
            ev = E.conform_to_schema(E.project_events(C.events_branch(records), self.settings), self.event_columns,
                                     self.settings)
            self.write(ev.select(
                "source_pos", "distinct_id", "type", "event", "time", "date", "row_id", "user_id",
                *[F.col(f"`{c}`") for c, _ in self.event_columns], "seq", order_key().alias("ord"),
            ), "events", batch_id)
            self.write(I.complete_signups(I.signups(C.events_branch(records))).select(
                "original_id", "user_id", "source_pos", order_key().alias("ord")), "signups", batch_id)
            w = I.identity_writes(C.events_branch(records))
            self.write(w.groupBy("user_id").agg(
                F.max_by(F.struct("distinct_id", "ord"), F.when(F.col("is_login"), F.col("ord"))).alias("login"),
                F.max_by(F.struct("distinct_id", "ord"), F.when(~F.col("is_login"), F.col("ord"))).alias("device"),
            ), "identities", batch_id)
        rej = records.filter(F.col("reason").isNotNull()).select("source_pos", "value", "reason")
        if outcomes is not None:
            unknown = outcomes.filter(F.col("method") == "unknown_user").select(F.col("rec_pos").alias("source_pos"))
            rej = rej.unionByName(unknown.join(records.select("source_pos", "value"), "source_pos").select(
                "source_pos", "value", F.lit("unknown_user").alias("reason")))
        self.write(rej, "rejects", batch_id)
        self.write(self.spark.range(1).select(F.lit(batch_id).cast("bigint").alias("b")), "committed", batch_id)

    # -- readers ------------------------------------------------------------

    def events_view(self, below: int | None = None) -> DataFrame:
        """Stored events plus committed batch rows (of batches below ``below``), with backfill from their signups."""
        cols = ["source_pos", "distinct_id", "type", "event", "time", "date", "row_id", "user_id",
                *[c for c, _ in self.event_columns]]
        committed = self.committed(below)
        new = None if committed is None else read_batches(self.spark, self.path("events"), committed=committed)
        stored = self.event_store.select(*[F.col(f"`{c}`") for c in cols])
        rows = stored.withColumn("ord", F.lit(None).cast("struct<seq:bigint,partition:int,offset:bigint>"))
        if new is not None:
            rows = rows.unionByName(new.select(*[F.col(f"`{c}`") for c in cols], "ord"))
        sig = None if committed is None else read_batches(self.spark, self.path("signups"), committed=committed)
        if sig is None:
            return rows.drop("ord")
        sig = sig.select("original_id", "user_id", "source_pos", F.col("ord.seq").alias("seq"),
                         F.col("ord.partition").alias("partition"), F.col("ord.offset").alias("offset"))
        return I.backfill(rows, sig).drop("ord", "old_user_id", "signup_pos")

    def users_view(self) -> DataFrame:
        return typed_users(self.users_snapshot(), self.user_columns, self.settings.zone)

    def rejects_view(self) -> DataFrame:
        r = read_batches(self.spark, self.path("rejects"), committed=self.committed())
        if r is None:
            return self.spark.createDataFrame([], "source_pos STRING, value STRING, reason STRING")
        return r.select("source_pos", "value", "reason")


def run_stream(log: DataFrame, state: StreamState, checkpoint: str, *, events: bool = True, users: bool = True,
               every: str | None = None, wait: bool = True):
    """Keep the tables of ``state`` current from a streaming log (``read_log`` or ``read_kafka``).

    With an interval such as '1 minute' in ``every`` it runs until stopped;
    without one it ends when the log is drained.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}

    def each(batch: DataFrame, batch_id: int) -> None:
        state.process(batch, batch_id, events=events, users=users)

    q = log.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if wait:
        q.awaitTermination()
    return q


def hourly_activity_stream(spark: SparkSession, log_path: str, settings: ProjectSettings, out_path: str,
                           checkpoint: str, max_files_per_trigger: int | None = None, wait: bool = True):
    """Stateful hourly counts per event name and user, updated as late rows arrive; state is checkpointed.

    Counts are kept per user, so no state row grows with the number of users;
    ``hourly_view`` totals them.
    Redelivered positions are removed by streaming deduplication, and each
    micro-batch writes the windows it updated; the newest write of a window is
    its current value. No watermark is set, so no row is ever dropped as late.
    """
    src = read_log(spark, log_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    ev = C.events_branch(C.clean(src.dropDuplicates(POSITION), settings))
    agg = ev.groupBy(F.window(F.timestamp_millis("time_ms"), "1 hour").alias("w"), "event", "user_id").agg(
        F.count("*").alias("n_events"))
    out = agg.select(F.col("w.start").alias("window_start"), "event", "user_id", "n_events")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    q = (out.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    if wait:
        q.awaitTermination()
    return q


def hourly_view(spark: SparkSession, out_path: str) -> DataFrame:
    """Events and distinct users of every hour and event, from the newest update of each user's count."""
    rows = read_batches(spark, out_path)
    if rows is None:
        return spark.createDataFrame([], "window_start TIMESTAMP, event STRING, n_events BIGINT, n_users BIGINT")
    latest = rows.groupBy("window_start", "event", "user_id").agg(F.max_by("n_events", "batch_id").alias("n_events"))
    return latest.groupBy("window_start", "event").agg(F.sum("n_events").alias("n_events"), F.count("user_id").alias("n_users"))
