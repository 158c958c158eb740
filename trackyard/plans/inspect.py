"""Inspection queries over the cleaning stage: what each rule did to each record.

Each function takes ``(spark, folder)`` where ``folder`` holds the tables as
``<name>.parquet``, and returns a DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from trackyard.operators import clean as C
from trackyard.operators.clean import top_key_rename
from trackyard.plans.pipeline import pipeline
from trackyard.settings import ENVELOPE_FIELDS, PROFILE_TYPES


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log in its transport schema, one row per distinct position; NULL values kept."""
    return pipeline(spark, folder).tables.log()


def add_source_pos(spark: SparkSession, folder: str) -> DataFrame:
    """Lineage string of every message, including tombstones and unparsable ones."""
    return pipeline(spark, folder).records.select("partition", "offset", "source_pos")


def parse_log(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that are one JSON object, re-serialized as compact JSON."""
    r = pipeline(spark, folder).cleaned
    return r.filter(F.col("top").isNotNull()).select(
        "topic", "partition", "offset", "log_ts", F.to_json(F.col("v")).alias("record")
    )


def validate_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope verdict of every parsed record: NULL or the first failing rule."""
    r = pipeline(spark, folder).records
    parsed = ~F.col("envelope_reason").eqNullSafe(F.lit("not_object"))
    return r.filter(parsed).select("source_pos", F.col("envelope_reason").alias("reason"))


def filter_project(spark: SparkSession, folder: str, project_id: int = 2) -> DataFrame:
    """Project id as read, and whether the record is kept for ``project_id``, dropped or rejected."""
    r = pipeline(spark, folder, project_id).records
    return r.filter(F.col("project_outcome").isNotNull()).select(
        "source_pos", "project_id_read", F.col("project_outcome").alias("outcome")
    )


def coerce_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Typed envelope of kept records."""
    return pipeline(spark, folder).kept.select(
        "source_pos", "distinct_id", "type", "event", "time_ms", "user_id", "original_id"
    )


def _each_kept(cleaned: DataFrame, items: Column, *names: str) -> DataFrame:
    """One row per item of every kept record, under ``names``.

    The outer explode and the test behind it keep filters above the explode. A
    filter below it would parse and clean each message again for every column it reads.
    """
    kept = F.when(F.col("project_outcome") == "kept", items)
    return cleaned.select("source_pos", F.explode_outer(kept).alias(*names)).filter(F.col(names[0]).isNotNull())


def drop_transport_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level fields left after removing transport fields, with their JSON values."""
    fields = _each_kept(pipeline(spark, folder).cleaned, F.col("top_fields"), "field", "value")
    return fields.select(
        "source_pos", "field", F.to_json(F.col("value")).alias("value_json")
    )


def rename_preset_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Old and new key of every top-level field and property under the dollar rule."""
    def keys(column: str, level: str) -> Column:
        return F.transform(F.map_keys(column), lambda k: F.struct(F.lit(level).alias("level"), k.alias("key")))

    both = F.concat(keys("top_fields", "top"), keys("props", "properties"))
    return _each_kept(pipeline(spark, folder).cleaned, both, "e").select(
        "source_pos", "e.level", "e.key", top_key_rename(F.col("e.key")).alias("new_key"))


def rename_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Properties renamed by the rename map, with their values."""
    p = pipeline(spark, folder)
    renames = p.settings.property_renames
    m = F.create_map(*[F.lit(x) for kv in renames.items() for x in kv])
    renamed = F.map_filter("props", lambda k, v: F.array_contains(F.map_keys(m), k))
    return _each_kept(p.cleaned, renamed, "key", "value").select(
        "source_pos", "key", m[F.col("key")].alias("new_key"), F.to_json(F.col("value")).alias("value_json")
    )


def drop_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of the property key rules for every property key."""
    return _each_kept(pipeline(spark, folder).cleaned, F.col("prop_rules"), "r").select(
        "source_pos", F.col("r.key").alias("key"), F.col("r.outcome").alias("outcome"), F.col("r.new_key").alias("new_key")
    )


def resolve_name_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Winner of every final field name after renaming and lower-casing."""
    return _each_kept(pipeline(spark, folder).cleaned, F.col("resolved"), "e").select(
        "source_pos", F.col("e.name").alias("name"), F.col("e.key").alias("winner_key"),
        F.to_json(F.col("e.value")).alias("value_json"),
    )


def flatten_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Flat fields of every kept record."""
    k = pipeline(spark, folder).kept
    fields = k.select("source_pos", "type", F.explode("flat").alias("name", "value"))
    null_unset = (F.col("type") == "profile_unset") & F.call_function("is_variant_null", F.col("value"))
    return fields.filter(~F.coalesce(null_unset, F.lit(False)) | F.col("name").isin(*ENVELOPE_FIELDS)).select(
        "source_pos", "name", F.to_json(F.col("value")).alias("value_json")
    )


def route_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Branch of every kept record."""
    return pipeline(spark, folder).kept.select("source_pos", "type", "route")


def split_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Signup events copied aside for stitching."""
    return pipeline(spark, folder).signups.select("source_pos", "distinct_id", "original_id", "user_id", "time_ms")


def add_row_id(spark: SparkSession, folder: str) -> DataFrame:
    """Position-derived row id of every events-branch record."""
    return pipeline(spark, folder).log_event_rows.select("source_pos", "row_id")


def shift_time(spark: SparkSession, folder: str) -> DataFrame:
    """Stored (shifted) time of every events-branch record."""
    return pipeline(spark, folder).log_event_rows.select("source_pos", "time")


def derive_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar day of every events-branch record in the project zone."""
    return pipeline(spark, folder).log_event_rows.select("source_pos", "date")


def project_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows without project fields, before backfill."""
    return pipeline(spark, folder).log_event_rows.select(
        "distinct_id", "type", "event", "time", "date", "source_pos", "user_id"
    )


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Declared event property columns of every events-branch record."""
    p = pipeline(spark, folder)
    return p.log_event_rows.select("source_pos", *[F.col(f"`{c}`") for c, _ in p.declared_event_properties])


def project_profile_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Payload properties of profile records; a delete is listed once with no payload."""
    u = pipeline(spark, folder).users_branch.filter(F.col("type").isin(*PROFILE_TYPES))
    payload = u.select("source_pos", "type", F.explode("payload").alias("name", "value")).filter(
        ~F.call_function("is_variant_null", F.col("value"))
    ).filter(F.col("type") != "profile_delete")
    deletes = u.filter(F.col("type") == "profile_delete").select(
        "source_pos", "type", F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("value_json")
    )
    return payload.select("source_pos", "type", "name", F.to_json(F.col("value")).alias("value_json")).unionByName(deletes)


def hot_key_report(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The distinct ids sending the most records, with their share and partition spread."""
    r = pipeline(spark, folder).records.filter(~F.col("envelope_reason").eqNullSafe(F.lit("not_object")))
    # Total parsed records as a scalar subquery: computed once, no join.
    total = r.agg(F.count("*")).scalar()
    ids = r.select("distinct_id", "partition").filter(
        F.col("distinct_id").isNotNull()
    )
    counts = ids.groupBy("distinct_id").agg(
        F.count("*").alias("n_records"), F.count_distinct("partition").alias("n_partitions")
    )
    top = counts.orderBy(F.desc("n_records"), F.col("distinct_id")).limit(k)
    # Ranks are numbered over the k rows left after the top-k, so this window is tiny.
    w = F.row_number().over(Window.orderBy(F.desc("n_records"), F.col("distinct_id")))
    return top.select(
        w.cast("int").alias("rank"), "distinct_id", "n_records",
        (F.col("n_records") / total).alias("share"), "n_partitions",
    )


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: rows, positions, redeliveries and producer retries of an earlier payload."""
    p = pipeline(spark, folder)
    raw = p.tables.raw_log()
    per_part = raw.groupBy("partition").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("offset").alias("n_positions"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    # Every position is a retry but the first of its payload, so counting both is enough.
    payloads = p.tables.log().filter(F.col("value").isNotNull()).groupBy(F.sha2("value", 256).alias("h"), "partition").agg(
        F.count("*").alias("n"), F.min(F.struct(F.unix_micros("log_ts").alias("at"), "partition", "offset")).alias("first"))
    sent = payloads.select("partition", "n")
    firsts = payloads.groupBy("h").agg(F.min("first").alias("first")).select("first.partition", F.lit(-1).cast("bigint").alias("n"))
    retries = sent.unionByName(firsts).groupBy("partition").agg(F.sum("n").alias("n_retries"))
    return per_part.join(retries, "partition", "left").select(
        "partition", "n_rows", "n_positions", (F.col("n_rows") - F.col("n_positions")).alias("n_redelivered"),
        F.coalesce(F.col("n_retries"), F.lit(0)).cast("bigint").alias("n_retries"), "min_offset", "max_offset",
    )


def partition_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: committed offset, log end, pending positions and the oldest pending time."""
    p = pipeline(spark, folder)
    log = p.tables.log()
    commits = p.tables.log_commits.dropDuplicates(["topic", "partition"]).select(
        "topic", "partition", "committed_offset", "committed_at"
    )
    # One commit row per log partition: bounded by the topic's partition count.
    j = log.join(F.broadcast(commits), ["topic", "partition"], "left")
    pending = F.col("committed_offset").isNull() | (F.col("offset") > F.col("committed_offset"))
    return j.groupBy("topic", "partition").agg(
        F.first("committed_offset", ignorenulls=True).alias("committed_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.when(pending, 1)).alias("backlog"),
        F.min(F.when(pending, F.col("log_ts"))).alias("oldest_pending_ts"),
        F.first("committed_at", ignorenulls=True).alias("committed_at"),
    )


def _lagged_events(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    ev = p.log_event_rows
    return ev.select("date", (F.unix_millis("log_ts") - F.col("time_ms")).alias("lag"))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """How late events reach the log, per event day and lateness bucket."""
    hour = 3_600_000
    lag = F.col("lag")
    bucket = (
        F.when(lag < 0, "ahead").when(lag < hour, "on_time").when(lag < 24 * hour, "hours").otherwise("days")
    )
    return _lagged_events(spark, folder).withColumn("bucket", bucket).groupBy("date", "bucket").agg(
        F.count("*").alias("n_events"), F.max("lag").alias("max_lag_ms")
    )


def lag_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 arrival lag per event day (rank error far below 1%)."""
    q = _lagged_events(spark, folder).groupBy("date").agg(
        F.count("*").alias("n_events"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], 10000).alias("q"),
    )
    return q.select("date", "n_events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def profile_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Profile changes per type and log day in the project zone, and the ids they touched."""
    p = pipeline(spark, folder)
    u = p.users_branch.filter(F.col("type").isin(*PROFILE_TYPES))
    return u.withColumn("day", F.to_date(F.from_utc_timestamp("log_ts", p.settings.zone))).groupBy("day", "type").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("distinct_id").alias("n_distinct_ids"),
        F.count(F.when(F.col("user_id").isNull(), 1)).alias("n_without_user_id"),
    )
