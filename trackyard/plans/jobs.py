"""Batch jobs that write tables, and the queries that read what they wrote.

Tables are written under the run folder inside the shared checkpoint folder
(``spark.checkpoint.dir``): the events table partitioned by ``date``, the users
snapshot, the rejects table and the committed offsets. Every write is an
overwrite of a folder determined by the inputs, so a rerun or a retried task
leaves the same files.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from trackyard.operators import clean as C
from trackyard.operators import schema as S
from trackyard.plans.pipeline import _LOCK, Pipeline, pipeline
from trackyard.plans.users import users, users_of
from trackyard.session import path_exists

EVENT_KEY = ["distinct_id", "type", "event", "time", "row_id"]


# -- rejects -----------------------------------------------------------------


def rejects(p: Pipeline, unknown_users: DataFrame | None = None) -> DataFrame:
    """Refused messages with the first reason that applies; other projects leave no row."""
    r = p.records.filter(F.col("reason").isNotNull()).select("source_pos", "value", "reason")
    if unknown_users is None:
        return r
    # Both sides grow with the log, so neither is broadcast.
    unk = unknown_users.select("source_pos").hint("merge").join(p.records.select("source_pos", "value"), "source_pos").select(
        "source_pos", "value", F.lit("unknown_user").alias("reason"))
    return r.unionByName(unk)


def reject_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every refused log message with its raw text and reason, as the jobs write it."""
    p = pipeline(spark, folder)
    unknown = users(spark, folder).resolved.filter(F.col("method") == "unknown_user")
    return p.written("rejects", lambda: p.materializer("rejects")(rejects(p, unknown), "table"))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Refused records per reason and log day (project zone), to alert on producer regressions."""
    p = pipeline(spark, folder)
    rej = reject_log(spark, folder).join(p.records.select("source_pos", "log_ts", "partition"), "source_pos")
    return rej.withColumn("day", F.to_date(F.from_utc_timestamp("log_ts", p.settings.zone))).groupBy("day", "reason").agg(
        F.count("*").alias("n_records"), F.count_distinct("partition").alias("n_partitions"))


# -- events ------------------------------------------------------------------


def new_columns(p: Pipeline) -> DataFrame:
    """Columns the log adds to the tables (evolve_schema), written once per run."""
    from trackyard.settings import PROFILE_TYPES

    with _LOCK:
        if not hasattr(p, "_new_columns"):
            profiles = p.users_branch.filter(F.col("type").isin(*PROFILE_TYPES))
            cols = S.evolve_schema(p.events_branch, profiles, p.tables.column_catalog)
            p._new_columns = p.materializer("schema")(cols, "new_columns")
        return p._new_columns


def evolve_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Property columns seen in the log that neither table declares, with their types."""
    return new_columns(pipeline(spark, folder))


def added_event_columns(p: Pipeline) -> list[tuple[str, str]]:
    """New events columns and their types (schema metadata: one row per new property name)."""
    rows = new_columns(p).filter(F.col("table_name") == "events").orderBy("column_name").collect()
    return [(r["column_name"], r["data_type"]) for r in rows]


def upsert_partitions(spark: SparkSession, path: str, rows: DataFrame, key: list[str], stage: str) -> None:
    """Upsert ``rows`` by ``key`` into the date-partitioned table at ``path``.

    Only the dates the rows touch are read, merged and rewritten (dynamic
    partition overwrite); the merge is staged first, so the table is never read
    and overwritten by the same job.
    """
    rows.write.mode("overwrite").parquet(f"{stage}/incoming")
    incoming = spark.read.schema(rows.schema).parquet(f"{stage}/incoming")
    table = spark.read.schema(rows.schema).parquet(path)
    touched = incoming.select(F.col("date").alias("touched")).distinct()
    # Rows without a date share a partition too.
    current = table.join(touched, table["date"].eqNullSafe(touched["touched"]), "left_semi")
    upsert_by_key(current, incoming, key).write.mode("overwrite").parquet(f"{stage}/merged")
    spark.read.parquet(f"{stage}/merged").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "date").parquet(path)


def events_job(p: Pipeline) -> DataFrame:
    """The events table of this run, written once."""
    return p.written("events", lambda: update_events(p, f"{p.work_dir}/tables/events-{uuid.uuid4().hex}"))


def update_events(p: Pipeline, path: str) -> DataFrame:
    """Write this run's events: new log events and backfilled stored rows, upserted by date partition.

    A new table at ``path`` takes the stored events too; one that an earlier run or
    session left there is extended. New property columns are
    added as the log brings them; older rows hold NULL in them.
    """
    flags = ("ord", "signup_pos", "stored", "old_user_id")
    stitched = p.stitched_events(added_event_columns(p))
    if not path_exists(p.spark, path):
        table = stitched.drop(*flags)
        table.write.partitionBy("date").parquet(path)
        return p.spark.read.schema(table.schema).parquet(path)
    written = ~F.col("stored") | (F.col("signup_pos").isNotNull() & ~F.col("old_user_id").eqNullSafe(F.col("user_id")))
    rows = stitched.filter(written).drop(*flags)
    upsert_partitions(p.spark, path, rows, EVENT_KEY, f"{p.work_dir}/stage/{uuid.uuid4().hex}")
    return p.spark.read.schema(rows.schema).parquet(path)


def events_table(spark: SparkSession, folder: str) -> DataFrame:
    """Batch job: stored events plus the new log events, stitched, widened and written by date."""
    p = pipeline(spark, folder)
    out = events_job(p)
    reject_log(spark, folder)
    users_table_job(spark, folder)
    cols = [c for c in p.events_table.columns if c not in ("old_user_id", "stored")]
    return out.select(*[F.col(f"`{c}`") for c in cols])


def users_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the users snapshot of this run and return it."""
    u = users(spark, folder)
    return u.p.written("users", lambda: u.p.materializer("tables")(u.users_table, "users"))


def widened_event_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per new events column: rows that hold a value, values that do not fit, rows without it."""
    p = pipeline(spark, folder)
    events_job(p)
    return S.widened_counts(p.events_branch, new_columns(p))


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the events and users tables after the batch job."""
    p = pipeline(spark, folder)
    ev = p.events_table.agg(F.count("*").alias("n")).select(F.lit("events").alias("table_name"), "n")
    us = users(spark, folder).users_table.agg(F.count("*").alias("n")).select(F.lit("users").alias("table_name"), "n")
    return ev.unionByName(us)


def upsert_by_key(existing: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """One row per key; an incoming row replaces every non-key column of an existing one.

    Columns only one side has (new property columns) are NULL on the other.
    """
    cols = existing.columns + [c for c in incoming.columns if c not in existing.columns]
    keys = incoming.select(*[F.col(f"`{k}`").alias(f"_k_{k}") for k in key])
    same = None
    for k in key:
        c = existing[f"`{k}`"].eqNullSafe(keys[f"_k_{k}"])
        same = c if same is None else same & c
    kept = existing.join(keys, same, "left_anti")
    return kept.unionByName(incoming, allowMissingColumns=True).select(*[F.col(f"`{c}`") for c in cols])


def write_events(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the new log events into the stored events by the five-part key, partitioned by date.

    Only the dates the new rows touch are rewritten (dynamic partition overwrite).
    """
    p = pipeline(spark, folder)
    cols = ["distinct_id", "type", "event", "time", "row_id", "source_pos", "user_id", "date"]

    def write() -> DataFrame:
        path = f"{p.work_dir}/tables/events_upserted-{uuid.uuid4().hex}"
        p.tables.event_store.select(*cols).write.partitionBy("date").parquet(path)
        incoming = p.events_table.filter(~F.col("stored")).select(*cols)
        upsert_partitions(spark, path, incoming, EVENT_KEY, f"{p.work_dir}/stage/{uuid.uuid4().hex}")
        return spark.read.schema(incoming.schema).parquet(path).select(*cols)

    return p.written("events_upserted", write)


# -- all projects ------------------------------------------------------------


def split_by_project(p: Pipeline, projects: list[int]) -> DataFrame:
    """The log's messages with the tracked project each names, stored by project.

    One light pass reads only the envelope, so each project's run parses its own
    messages instead of the whole log.
    """
    read = C.filter_project(C.validate_envelope(C.parse_log(p.log)), p.settings.project_id)
    path = f"{p.work_dir}/by_project-{uuid.uuid4().hex}"
    messages = read.filter(F.col("project_id_read").isin(projects)).select(
        "topic", "partition", "offset", "log_ts", "value", F.col("project_id_read").alias("of_project"))
    messages.write.partitionBy("of_project").parquet(path)
    return p.spark.read.schema(messages.schema).parquet(path)


def register(p: Pipeline, base: str, path: str, schema) -> None:
    """Name the files at ``path`` as the project's ``base`` table, in place of an earlier one."""
    db, name = p.settings.db_name, p.settings.table_name(base)
    p.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{p.work_dir}/warehouse/{db}.db'")
    p.spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
    p.spark.catalog.createTable(f"`{db}`.`{name}`", path=path, source="parquet", schema=schema)


def all_projects_events(spark: SparkSession, folder: str) -> DataFrame:
    """Batch job: load every tracked project from the shared log and give all their stored events.

    Each project has its own settings and tables. Projects with user updates get
    a users table, which holds identity columns only where the project asks so.
    """
    main = pipeline(spark, folder)
    # Tracked projects is a small configuration table.
    projects = sorted(r["project_id"] for r in main.tables.tracked_projects.select("project_id").distinct().collect())
    messages = split_by_project(main, projects)
    found = []
    for project_id in projects:
        own = messages.filter(F.col("of_project") == project_id).drop("of_project")
        p = Pipeline(spark, folder, project_id, log=own, tag=main.tag)
        path = f"{p.work_dir}/tables/events-{uuid.uuid4().hex}"
        events = update_events(p, path)
        register(p, "events", path, events.schema)
        if p.settings.with_user_update:
            u = users_of(p)
            table = u.ids_only[0].select("id", "first_id", "second_id", "source_pos") if p.settings.ids_only else u.users_table
            path = f"{p.work_dir}/tables/users-{uuid.uuid4().hex}"
            table.write.parquet(path)
            register(p, "users", path, table.schema)
        found.append(events.select(
            F.lit(project_id).cast("bigint").alias("project_id"), "source_pos", "distinct_id", "type", "event", "time", "date",
            "user_id", "d_os", "amount"))
    return reduce(DataFrame.unionByName, found)


# -- tables ------------------------------------------------------------------


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create both tables empty for every tracked project, dropping existing ones of the same name."""
    p = pipeline(spark, folder)
    from trackyard.settings import load_settings

    declared = {t: p.tables.declared_columns(t) for t in ("events", "users")}
    keys = {(r["table_name"], r["column_name"]) for r in p.tables.catalog_rows if r["in_key"]}
    # Tracked projects is a small configuration table.
    projects = [r["project_id"] for r in p.tables.tracked_projects.select("project_id").collect()]
    rows = []
    for pid in sorted(projects):
        st = load_settings(p.tables.tracked_projects, pid)
        db = st.db_name
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{p.work_dir}/warehouse/{db}.db'")
        for base, cols in declared.items():
            name = st.table_name(base)
            spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
            ddl = ", ".join(
                f"`{c}` {t}" + (" NOT NULL" if (base, c) in keys else "") for c, t in cols
            )
            spark.sql(f"CREATE TABLE `{db}`.`{name}` ({ddl}) USING parquet LOCATION '{p.work_dir}/warehouse/{db}.db/{name}'")
            # File tables store every column as nullable, so nullability is reported as declared.
            schema = spark.table(f"`{db}`.`{name}`").schema
            for i, f in enumerate(schema.fields, start=1):
                rows.append((pid, base, f.name, f.dataType.simpleString(), i, (base, f.name) not in keys))
    return spark.createDataFrame(
        rows, "project_id BIGINT, table_name STRING, column_name STRING, data_type STRING, ordinal INT, nullable BOOLEAN"
    )


# -- restart -----------------------------------------------------------------


def restricted_log(p: Pipeline) -> DataFrame:
    """Log messages above the committed offset of their partition (all of a partition without a commit)."""
    # One commit row per log partition: bounded by the topic's partition count.
    commits = F.broadcast(p.tables.log_commits.dropDuplicates(["topic", "partition"]).select(
        "topic", "partition", "committed_offset"))
    log = p.tables.log()
    j = log.join(commits, ["topic", "partition"], "left")
    return j.filter(F.col("committed_offset").isNull() | (F.col("offset") > F.col("committed_offset"))).drop(
        "committed_offset")


def resume_after_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows from only the messages past the committed offsets, and the new commits recorded."""
    base = pipeline(spark, folder)
    p = Pipeline(spark, folder, base.settings.project_id, log=restricted_log(base), tag="resume")
    ev = p.events_table
    # Partitions without new messages keep their commit, so the next restart skips them too.
    earlier = p.tables.log_commits.select("topic", "partition", "committed_offset")
    reached = p.tables.log().select("topic", "partition", F.col("offset").alias("committed_offset"))
    new_commits = earlier.unionByName(reached).groupBy("topic", "partition").agg(
        F.max("committed_offset").alias("committed_offset")).withColumn("committed_at", F.lit(p.run_time).cast("timestamp"))
    p.materializer("commits")(new_commits, "log_commits")
    return ev.select("source_pos", "distinct_id", "type", "event", "time", "date", "user_id")
