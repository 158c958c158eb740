"""The batch pipeline over one data folder: cleaned records and the derived event rows.

The cleaned record frame is the one fan-out point: rejects, events, signups and
profile changes all read it, so it is written once per run instead of
re-parsing the JSON for every branch.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from trackyard.operators import clean as C
from trackyard.operators import events as E
from trackyard.operators import identity as I
from trackyard.operators.clean import order_key
from trackyard.session import app_id, ensure_checkpoint_dir, folder_state, prepare, run_folder
from trackyard.settings import MAIN_PROJECT
from trackyard.sources.tables import TableFolder

_PIPELINES: dict = {}
_LOCK = threading.RLock()


def pipeline(spark: SparkSession, folder: str, project_id: int = MAIN_PROJECT) -> "Pipeline":
    """The pipeline of a folder, shared by all queries of one session until the folder's files change."""
    state = folder_state(spark, folder)
    key = (id(spark), folder.rstrip("/"), project_id, state)
    with _LOCK:
        if key not in _PIPELINES:
            _PIPELINES[key] = Pipeline(spark, folder, project_id, tag=state)
        return _PIPELINES[key]


def start_anew() -> None:
    """Forget all runs of this session, so the next query computes everything it needs."""
    with _LOCK:
        _PIPELINES.clear()


def once(method):
    """Like ``cached_property``, computed once per object even when queries run on several threads."""
    name = f"_once_{method.__name__}"

    def get(self):
        with _LOCK:
            if not hasattr(self, name):
                setattr(self, name, method(self))
            return getattr(self, name)

    get.__doc__ = method.__doc__
    return property(get)


def default_checkpoint_dir(spark: SparkSession) -> str:
    """The warehouse folder, for sessions on one machine; a cluster must name a shared folder."""
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.conf.get("spark.master", "local").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    wh = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")
    return f"{wh}/_trackyard_checkpoints"


class Pipeline:
    """Cleaned records, event rows and stitched events of one log and its stored tables."""

    def __init__(self, spark: SparkSession, folder: str, project_id: int = MAIN_PROJECT, log: DataFrame | None = None, tag: str = ""):
        self.spark = prepare(spark)
        ensure_checkpoint_dir(spark, default_checkpoint_dir(spark))
        self.tables = TableFolder(spark, folder)
        self.settings = self.tables.settings(project_id)
        self._log = log
        self.tag = tag
        self._written: dict[str, DataFrame] = {}

    def written(self, name: str, write: Callable[[], DataFrame]) -> DataFrame:
        """The output ``name`` of this run, written when first asked for."""
        with _LOCK:
            if name not in self._written:
                self._written[name] = write()
            return self._written[name]

    @property
    def event_store(self) -> DataFrame:
        """The stored events; they belong to the main project, so others start empty."""
        store = self.tables.event_store
        return store if self.settings.project_id == MAIN_PROJECT else store.limit(0)

    @property
    def user_store(self) -> DataFrame:
        """The stored users, likewise."""
        store = self.tables.user_store
        return store if self.settings.project_id == MAIN_PROJECT else store.limit(0)

    @property
    def log(self) -> DataFrame:
        """The log this run reads: one row per distinct position."""
        return self._log if self._log is not None else self.tables.log()

    # -- cleaning -----------------------------------------------------------

    @cached_property
    def work_dir(self) -> str:
        """Folder of this run's intermediate tables, under the shared checkpoint folder."""
        # Each application writes its own intermediates, so concurrent sessions never share files.
        return run_folder(self.spark, self.tables.base, str(self.settings.project_id), self.tag, app_id(self.spark))

    def materializer(self, prefix: str):
        """A function that writes a table under this run's folder and reads it back.

        Every write gets a folder of its own, so results returned earlier stay readable.
        """

        def write(df: DataFrame, name: str) -> DataFrame:
            path = f"{self.work_dir}/{prefix}/{name}-{uuid.uuid4().hex}"
            df.write.parquet(path)
            return self.spark.read.parquet(path)

        return write

    @once
    def records(self) -> DataFrame:
        """One row per distinct log position with the cleaning results.

        Written once as Parquet in the shared folder and read back: every branch
        reads it, later stages prune it to the columns they use, and the long
        cleaning lineage is cut.
        """
        path = f"{self.work_dir}/records-{uuid.uuid4().hex}"
        C.record_table(C.clean(self.log, self.settings)).write.parquet(path)
        return C.profile_payload(self.spark.read.parquet(path))

    @property
    def cleaned(self) -> DataFrame:
        """Every intermediate column of the cleaning rules, recomputed from the log (not stored)."""
        return C.clean(self.log, self.settings)

    @property
    def kept(self) -> DataFrame:
        return C.kept(self.records)

    @property
    def events_branch(self) -> DataFrame:
        return C.events_branch(self.records)

    @property
    def users_branch(self) -> DataFrame:
        return C.users_branch(self.records)

    @cached_property
    def run_time(self):
        """The sync time stamped on rows this run writes: the newest log time, so reruns agree."""
        row = self.tables.raw_log().agg(F.max("log_ts").alias("t")).collect()[0]
        return row["t"]

    # -- events -------------------------------------------------------------

    @cached_property
    def declared_event_properties(self) -> list[tuple[str, str]]:
        return E.event_property_columns(self.tables.declared_columns("events"))

    @property
    def log_event_rows(self) -> DataFrame:
        """Event rows of the log before backfill, with declared property columns."""
        df = E.project_events(self.events_branch, self.settings)
        df = E.conform_to_schema(df, self.declared_event_properties, self.settings)
        return df

    @property
    def signups(self) -> DataFrame:
        return I.signups(self.events_branch)

    def stitched_events(self, added: list[tuple[str, str]] = ()) -> DataFrame:
        """Stored and new event rows with user ids after backfill; ``old_user_id`` keeps the sent id.

        ``added`` lists new (column, type) pairs filled from the log's flat fields;
        stored rows hold NULL in them.
        """
        from trackyard.functions.convert import to_new_column

        prop_cols = [c for c, _ in self.declared_event_properties]
        at = F.lit(self.run_time).cast("timestamp")
        log_rows = self.log_event_rows.select(
            "source_pos", "distinct_id", "type", "event", "time", "date", "row_id", "user_id",
            *[F.col(f"`{c}`") for c in prop_cols],
            *[to_new_column(F.col("flat")[c], t).alias(c) for c, t in added],
            at.alias("synced_at"), F.col("seq"), order_key().alias("ord"), F.lit(False).alias("stored"),
        )
        stored = self.event_store.select(
            "source_pos", "distinct_id", "type", "event", "time", "date", "row_id", "user_id",
            *[F.col(f"`{c}`") for c in prop_cols],
            *[F.lit(None).cast(log_rows.schema[c].dataType).alias(c) for c, _ in added],
            "synced_at", "seq", F.lit(None).cast(log_rows.schema["ord"].dataType).alias("ord"), F.lit(True).alias("stored"),
        )
        rows = stored.unionByName(log_rows)
        out = I.backfill(rows, self.signups)
        changed = F.col("stored") & F.col("signup_pos").isNotNull() & ~F.col("old_user_id").eqNullSafe(F.col("user_id"))
        return out.withColumn("synced_at", F.when(changed, at).otherwise(F.col("synced_at")))

    @once
    def events_table(self) -> DataFrame:
        """The events table after this run (written once): every stored row plus the new log events."""
        prop_cols = [c for c, _ in self.declared_event_properties]
        df = self.stitched_events().select(
            "source_pos", "distinct_id", "type", "event", "time", "date", "row_id", "user_id",
            *[F.col(f"`{c}`") for c in prop_cols], "synced_at", "seq", "old_user_id", "stored",
        )
        return self.materializer("events")(df, "table")
