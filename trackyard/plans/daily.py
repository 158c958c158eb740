"""Daily loads: one run per arrival day extends the tables that earlier runs left.

The tables live at a place the caller names, in the layout that the streaming
ingest keeps (``StreamState``), so readers use the same views. Each run reads only
its day of the log and writes only its own folders: event rows, rejects, finished
offsets, the users snapshot and a ledger row. The ledger row comes last. A run that
fails before it is repeated as a whole; a day that has one is never loaded again.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from trackyard.plans.pipeline import Pipeline, pipeline
from trackyard.plans.users import users_of
from trackyard.streaming.ingest import StreamState, read_batches

LEDGER = "day DATE, n_positions BIGINT, n_added BIGINT, n_restitched BIGINT, n_rejected BIGINT, n_events BIGINT, n_users BIGINT"


def daily_tables(p: Pipeline, root: str) -> StreamState:
    """The tables at ``root``; the first run there starts from the stored ones."""
    return StreamState(p.spark, root, p.settings, p.declared_event_properties, users_of(p).stored_property_columns,
                       p.event_store, p.user_store)


def ledger(state: StreamState) -> DataFrame:
    """What every finished run did, one row per day."""
    rows = read_batches(state.spark, state.path("ledger"))
    return state.spark.createDataFrame([], LEDGER) if rows is None else rows.drop("batch_id")


def restitched(state: StreamState, number: int) -> int:
    """Events stored before a run whose user id its signups changed.

    Events are counted by device and user before they meet the signups, so a device
    with many events costs no more than another.
    """
    signups = state.spark.read.parquet(f"{state.path('signups')}/batch_id={number}")
    last = signups.groupBy("original_id").agg(F.max_by("user_id", "ord").alias("new_user_id"))
    owned = state.events_view(below=number).groupBy("distinct_id", "user_id").agg(F.count("*").alias("n"))
    moved = owned.join(last, owned["distinct_id"] == last["original_id"]).filter(~F.col("user_id").eqNullSafe(F.col("new_user_id")))
    return moved.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def load_day(state: StreamState, log: DataFrame, day: date) -> None:
    """Load the messages that arrived on ``day`` in the project's zone, unless that day is finished.

    Days must be loaded in order.
    """
    number = int(f"{day:%Y%m%d}")
    done = {row["day"]: row["n_events"] for row in ledger(state).select("day", "n_events").collect()}
    if day in done:
        return
    if done and day < max(done):
        raise ValueError(f"{day} comes before the last loaded day, {max(done)}")

    def midnight(of: date):
        return F.to_utc_timestamp(F.lit(of).cast("timestamp"), state.settings.zone)

    own = log.filter((F.col("log_ts") >= midnight(day)) & (F.col("log_ts") < midnight(day + timedelta(days=1))))
    state.process(own, number)

    def written(table: str) -> int:
        return state.spark.read.parquet(f"{state.path(table)}/batch_id={number}").count()

    added = written("events")
    events = added + (done[max(done)] if done else state.event_store.count())
    row = (day, written("records"), added, restitched(state, number), written("rejects"), events, state.users_snapshot().count())
    state.write(state.spark.createDataFrame([row], LEDGER), "ledger", number)


def load_days(p: Pipeline, root: str) -> StreamState:
    """Load every day of the log that the tables at ``root`` lack, in order."""
    state, log = daily_tables(p, root), p.tables.raw_log()
    arrived = log.select(F.to_date(F.from_utc_timestamp("log_ts", p.settings.zone)).alias("day")).distinct()
    # One row per calendar day.
    for day in sorted(row["day"] for row in arrived.collect()):
        load_day(state, log, day)
    return state


def daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the log day by day into new tables and give the ledger.

    To keep tables from session to session, pass ``load_days`` a lasting place.
    """
    p = pipeline(spark, folder)
    return ledger(load_days(p, f"{p.work_dir}/daily-{uuid.uuid4().hex}"))
