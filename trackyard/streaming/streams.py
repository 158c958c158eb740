"""Streaming queries: consume the tracking log as a stream and return the tables it leaves.

Each function takes ``(spark, folder)``, drains the log of ``folder`` with an
``availableNow`` trigger (a production deployment passes ``run_stream`` a Kafka
topic and an interval instead), and returns the resulting table. Stream state and
checkpoints live under the shared checkpoint folder; running a function again
resumes from its checkpoint, finds nothing new and returns the same rows.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession, functions as F

from trackyard.plans.pipeline import pipeline
from trackyard.plans.users import users_of
from trackyard.session import run_folder
from trackyard.settings import MAIN_PROJECT
from trackyard.sources.log import read_log
from trackyard.streaming.ingest import StreamState, hourly_activity_stream, hourly_view, run_stream


def _state(spark: SparkSession, folder: str, name: str, project_id: int = MAIN_PROJECT) -> tuple[StreamState, str]:
    p = pipeline(spark, folder, project_id)
    u = users_of(p)
    root = run_folder(spark, p.tables.base, str(p.settings.project_id), "stream", name)
    state = StreamState(spark, f"{root}/tables", p.settings, p.declared_event_properties, u.stored_property_columns,
                        p.event_store, p.user_store)
    return state, f"{root}/checkpoint"


def ingest(spark: SparkSession, folder: str, name: str = "ingest", max_files_per_trigger: int | None = None,
           project_id: int = MAIN_PROJECT) -> StreamState:
    """Drain the log of ``folder`` through the ingest stream named ``name``; return its state."""
    state, ckpt = _state(spark, folder, name, project_id)
    log = read_log(spark, pipeline(spark, folder).tables.path("track_log"), stream=True, max_files_per_trigger=max_files_per_trigger)
    run_stream(log, state, ckpt)
    return state


def _ingest(spark: SparkSession, folder: str) -> StreamState:
    return ingest(spark, folder)


def stream_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events table left by the ingest stream (clean, store, stitch, identity upserts per micro-batch)."""
    return _ingest(spark, folder).events_view().select(
        "source_pos", "distinct_id", "type", "event", "time", "date", "user_id", "amount")


def stream_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users table left by the ingest stream, each micro-batch folded onto the previous snapshot."""
    return _ingest(spark, folder).users_view().select("id", "first_id", "second_id", "age", "points", "tags", "d_city")


def stream_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Refused messages written by the ingest stream, one per refused position."""
    return _ingest(spark, folder).rejects_view()


def live_tables(spark: SparkSession, folder: str, project_id: int = MAIN_PROJECT) -> DataFrame:
    """Events and profile of every user in the two tables that one continuous ingest keeps current.

    Drains the log once. To keep the tables current for good, pass ``run_stream``
    a broker topic from ``read_kafka`` and an interval.
    """
    state = ingest(spark, folder, project_id=project_id)
    events = state.events_view().filter(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("id")).agg(
        F.count("*").alias("n_events"), F.max("time").alias("last_time"))
    profiles = state.users_view().select("id", F.lit(True).alias("has_profile"), "first_id", "second_id")
    return events.join(profiles, "id", "full_outer").select(
        "id", F.coalesce("has_profile", F.lit(False)).alias("has_profile"), "first_id", "second_id",
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"), "last_time")


def stream_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct users per event hour and name from a stateful streaming aggregate."""
    p = pipeline(spark, folder)
    root = run_folder(spark, p.tables.base, str(p.settings.project_id), "stream", "hourly")
    hourly_activity_stream(spark, p.tables.path("track_log"), p.settings, f"{root}/tables/hourly", f"{root}/checkpoint")
    return hourly_view(spark, f"{root}/tables/hourly")


def concurrent_streams_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users table when the events stream and the users stream run at the same time.

    The users table has one writer, the users stream; the events stream writes
    events, rejects and the identity upserts it sees. Both queries run
    concurrently on one session, and the users stream applies identity steps in
    log order itself, so the final table does not depend on how the two
    interleave.
    """
    ev_state, ev_ckpt = _state(spark, folder, "concurrent_events")
    us_state, us_ckpt = _state(spark, folder, "concurrent_users")
    path = pipeline(spark, folder).tables.path("track_log")
    errors: list = []

    def run(state, ckpt, events, users_):
        try:
            run_stream(read_log(spark, path, stream=True), state, ckpt, events=events, users=users_)
        except Exception as e:
            errors.append(e)

    threads = [
        threading.Thread(target=run, args=(ev_state, ev_ckpt, True, False)),
        threading.Thread(target=run, args=(us_state, us_ckpt, False, True)),
    ]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    if errors:
        raise errors[0]
    return us_state.users_view()
