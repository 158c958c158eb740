"""Cleaning stage: decode, validate, keep one project, coerce, rename, flatten and route.

Everything here is a stateless, row-local projection: Catalyst fuses the whole
chain into one scan stage with no shuffle, and no Python runs per row. The
functions add columns to a frame of log messages so that later stages (and the
inspection queries) can select what they need from one pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from trackyard.functions import json as J
from trackyard.settings import (
    ENVELOPE_FIELDS,
    EVENT_TYPES,
    NON_PAYLOAD_FIELDS,
    PROFILE_TYPES,
    RESERVED_NAMES,
    ProjectSettings,
)


# The last millisecond of the year 9999.
LAST_TIME_MS = 253_402_300_799_999


def order_key() -> Column:
    """Arrival order of a message: log time, then partition, then offset."""
    return F.struct(F.col("seq"), F.col("partition"), F.col("offset"))


def parse_log(log: DataFrame) -> DataFrame:
    """Stamp lineage and decode each message.

    Adds ``source_pos`` ('partition_offset'), ``seq`` (log time in microseconds,
    the first part of the arrival order), ``v`` (the parsed JSON, NULL when the
    text does not parse or repeats a key) and ``top`` (its members when it is a
    single object).
    """
    v = F.call_function("try_parse_json", F.col("value"))
    return (
        log.withColumn("source_pos", F.concat_ws("_", F.col("partition").cast("string"), F.col("offset").cast("string")))
        .withColumn("seq", F.unix_micros(F.col("log_ts")))
        .withColumn("v", v)
        .withColumn("top", J.as_object(F.col("v")))
    )


def validate_envelope(df: DataFrame) -> DataFrame:
    """Add ``props`` and ``envelope_reason``: first failing envelope rule, NULL when valid.

    'missing_event' applies only to the event types; profile records need no event.
    """
    top = F.col("top")
    props = J.as_object(top["properties"])
    type_text = J.read_text(top["type"])
    missing_event = type_text.isin(*EVENT_TYPES) & ~J.is_scalar(top["event"])
    bad = (
        ~J.is_scalar(top["distinct_id"])
        | ~J.is_scalar(top["type"])
        | type_text.isNull()
        | ~J.is_scalar(top["time"])
        | ~J.is_scalar(top["project_id"])
        | props.isNull()
    )
    return (
        df.withColumn("props", F.when(top.isNotNull(), props))
        .withColumn(
            "envelope_reason",
            F.when(top.isNull(), F.lit("not_object"))
            .when(F.coalesce(missing_event, F.lit(False)), F.lit("missing_event"))
            .when(bad, F.lit("bad_envelope")),
        )
    )


def filter_project(df: DataFrame, project_id: int) -> DataFrame:
    """Add ``project_id_read`` and ``project_outcome`` ('kept', 'dropped', 'bad_project_id')."""
    pid = J.read_long_or_text(F.col("top")["project_id"], r"^-?[0-9]+$")
    return df.withColumn("project_id_read", F.when(F.col("envelope_reason").isNull(), pid)).withColumn(
        "project_outcome",
        F.when(F.col("envelope_reason").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("project_id_read").isNull(), "bad_project_id")
        .when(F.col("project_id_read") == F.lit(project_id), "kept")
        .otherwise("dropped"),
    )


def coerce_envelope(df: DataFrame) -> DataFrame:
    """Read the envelope into typed columns.

    distinct_id is text as sent or a number in plain decimal; time_ms is a JSON
    integer or digit text; user_id a top-level 64-bit integer; original_id is
    top-level text, else the text property ``original_id``; is_login is the
    boolean property ``$is_login_id``.
    """
    top = F.col("top")
    props = F.col("props")
    return (
        df.withColumn("distinct_id", J.plain_number_text(top["distinct_id"]))
        .withColumn("type", J.read_text(top["type"]))
        .withColumn("event", J.read_text(top["event"]))
        .withColumn("time_ms", J.read_long_or_text(top["time"], J.DIGIT_TEXT))
        .withColumn("user_id", J.read_long(top["user_id"]))
        .withColumn("original_id", F.coalesce(J.read_text(top["original_id"]), J.read_text(props["original_id"])))
        .withColumn("is_login", F.when(J.is_boolean(props["$is_login_id"]), J.get(props["$is_login_id"], "boolean")))
    )


def top_level_fields(df: DataFrame, settings: ProjectSettings) -> DataFrame:
    """Add ``top_fields``: top-level members minus transport fields and ``properties``."""
    drop = [*settings.transport_fields, "properties"]
    return df.withColumn("top_fields", F.map_filter(F.col("top"), lambda k, v: ~k.isin(*drop)))


def top_key_rename(k: Column) -> Column:
    """Top-level key rule: every '$' becomes 'd_'."""
    return F.replace(k, F.lit("$"), F.lit("d_"))


def property_key_rule(k: Column, settings: ProjectSettings) -> tuple[Column, Column]:
    """Property key rule, first match wins: rename map, '$' to 'd_', deny list, keep.

    Returns (outcome, new_key); new_key is NULL for dropped keys.
    """
    renames = settings.property_renames
    rename_map = F.create_map(*[x for kv in renames.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]) if renames else None
    denied = k.isin(*settings.denied_properties)
    in_map = k.isin(*renames)
    mapped = rename_map[k] if rename_map is not None else F.lit(None).cast("string")
    has_dollar = F.contains(k, F.lit("$"))
    outcome = (
        F.when(in_map, "renamed").when(has_dollar, "renamed").when(denied, "dropped").otherwise("kept")
    )
    new_key = F.when(in_map, mapped).when(has_dollar, top_key_rename(k)).when(denied, F.lit(None)).otherwise(k)
    return outcome, new_key


def property_rules(props: Column, settings: ProjectSettings) -> Column:
    """Array of (key, outcome, new_key) for every property key."""
    return F.transform(
        F.map_keys(props),
        lambda k: F.struct(k.alias("key"), property_key_rule(k, settings)[0].alias("outcome"),
                           property_key_rule(k, settings)[1].alias("new_key")),
    )


def property_outcomes(df: DataFrame, settings: ProjectSettings) -> DataFrame:
    """Add ``prop_rules``: array of (key, outcome, new_key) for every property key."""
    return df.withColumn("prop_rules", property_rules(F.col("props"), settings))


def fields_apart(df: DataFrame, settings: ProjectSettings) -> DataFrame:
    """Add ``apart``: the flat fields of a record whose names neither clash nor are reserved, else NULL.

    Nearly all records are such. They need no sorting by name, which costs more
    than all other cleaning rules together. Few hold a denied property or a JSON
    null, so only those have their fields looked at one by one.
    """
    renames = settings.property_renames
    denied = [k for k in settings.denied_properties if k not in renames and "$" not in k]

    def new_key(k: Column) -> Column:
        name = top_key_rename(k)
        for old, new in renames.items():
            name = F.when(k == old, new).otherwise(name)
        return F.lower(name)

    props = F.col("props")
    if denied:
        has_denied = F.arrays_overlap(F.map_keys(props), F.array(*[F.lit(k) for k in denied]))
        props = F.when(has_denied, F.map_filter(props, lambda k, v: ~k.isin(*denied))).otherwise(props)
    df = df.withColumn("_props", props)
    df = df.withColumn("_tops", F.transform(F.map_keys("top_fields"), lambda k: F.lower(top_key_rename(k))))
    df = df.withColumn("_own", F.transform(F.map_keys("_props"), new_key))
    names = F.concat("_tops", "_own")
    is_apart = (F.size(F.array_distinct(names)) == F.size("_tops") + F.size("_own")) & ~F.arrays_overlap(
        "_own", F.array(*[F.lit(name) for name in RESERVED_NAMES]))
    fields = F.map_from_arrays(names, F.concat(F.map_values("top_fields"), F.map_values("_props")))
    unset = F.coalesce(F.col("type") == "profile_unset", F.lit(False))
    kept = F.map_filter(fields, lambda k, v: ~F.coalesce(F.call_function("is_variant_null", v), F.lit(True))
                        | F.array_contains("_tops", k))
    # A message without the word holds no JSON null.
    has_null = F.contains("value", F.lit("null")) & ~unset
    return df.withColumn("apart", F.when(is_apart, F.when(has_null, kept).otherwise(fields))).drop("_props", "_tops", "_own")


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, and only where the result is asked for."""
    return F.transform(F.array(value), use)[0]


def settled_fields(top_fields: Column, props: Column, rules: Column) -> Column:
    """One (name, key, src, value) per final lower-case field name; see ``resolve_name_clashes``."""
    tops = F.transform(
        F.map_keys(top_fields),
        lambda k: F.struct(
            F.lower(top_key_rename(k)).alias("name"),
            F.when(k.isin(*ENVELOPE_FIELDS), 0).otherwise(2).alias("prio"),
            k.alias("key"),
            F.lit("top").alias("src"),
        ),
    )
    own = F.transform(
        F.filter(rules, lambda r: r["new_key"].isNotNull()),
        lambda r: F.struct(F.lower(r["new_key"]).alias("name"), F.lit(1).alias("prio"), r["key"].alias("key"),
                           F.lit("properties").alias("src")),
    )

    def free_name(e: Column, names: Column) -> Column:
        candidates = F.transform(
            F.sequence(F.lit(1), F.size(names) + 1), lambda n: F.concat(e["name"], F.repeat(F.lit("_"), n))
        )
        first_free = F.filter(candidates, lambda c: ~F.array_contains(names, c) & ~c.isin(*RESERVED_NAMES))[0]
        return F.when((e["src"] == "properties") & e["name"].isin(*RESERVED_NAMES), first_free).otherwise(e["name"])

    def named(entries: Column, names: Column) -> Column:
        return F.sort_array(F.transform(entries, lambda e: F.struct(
            free_name(e, names).alias("name"), e["prio"].alias("prio"), e["key"].alias("key"), e["src"].alias("src"))))

    def winners(entries: Column) -> Column:
        return F.transform(
            F.filter(entries, lambda e, i: (i == 0) | (entries[i - 1]["name"] != e["name"])),
            lambda e: F.struct(
                e["name"].alias("name"),
                e["key"].alias("key"),
                e["src"].alias("src"),
                F.when(e["src"] == "top", top_fields[e["key"]]).otherwise(props[e["key"]]).alias("value"),
            ),
        )

    return _given(F.concat(tops, own), lambda entries: _given(
        F.transform(entries, lambda e: e["name"]), lambda names: _given(named(entries, names), winners)))


def resolve_name_clashes(df: DataFrame) -> DataFrame:
    """Add ``resolved``: one (name, key, src, value) per final lower-case field name.

    Top-level envelope names keep their place. A property whose lower-cased name
    is reserved gains '_' until the name is neither reserved nor used by another
    field. Other clashes go to a property over a top-level field, then to the
    smallest original key by code point.
    """
    return df.withColumn("resolved", settled_fields(F.col("top_fields"), F.col("props"), F.col("prop_rules")))


def flatten_properties(df: DataFrame, settings: ProjectSettings) -> DataFrame:
    """Add ``flat``: map of final name to value.

    JSON-null property values are left out, except in unset records, where only
    the names count. Only records in which names clash go through the clash rules.
    """
    df = fields_apart(df, settings)
    unset = F.coalesce(F.col("type") == "profile_unset", F.lit(False))
    kept = F.filter(
        settled_fields(F.col("top_fields"), F.col("props"), property_rules(F.col("props"), settings)),
        lambda e: unset | ~((e["src"] == "properties") & F.coalesce(F.call_function("is_variant_null", e["value"]), F.lit(True))),
    )
    settled = F.map_from_entries(F.transform(kept, lambda e: F.struct(e["name"], e["value"])))
    return df.withColumn("flat", F.coalesce("apart", settled)).drop("apart")


def route_by_type(df: DataFrame, settings: ProjectSettings) -> DataFrame:
    """Add ``route``: events, events_and_users, users, unsupported or bad_time.

    Types match exactly, so 'Track' or 'profile_set ' are unsupported. Only event
    types can fail on time: it must be readable and a date that a timestamp can hold,
    which milliseconds are but the same instant in nanoseconds isn't.
    """
    t = F.col("type")
    upd = F.lit(bool(settings.with_user_update))
    return df.withColumn(
        "route",
        F.when(~F.coalesce(F.col("project_outcome") == "kept", F.lit(False)), F.lit(None).cast("string"))
        .when(t.isin(*EVENT_TYPES) & ~F.coalesce(F.abs(F.col("time_ms").cast("double")) <= LAST_TIME_MS, F.lit(False)), "bad_time")
        .when(t == "track", "events")
        .when((t == "track_signup") & upd, "events_and_users")
        .when(t == "track_signup", "events")
        .when(t.isin(*PROFILE_TYPES) & upd, "users")
        .when(t.isin(*PROFILE_TYPES), "unsupported")
        .otherwise("unsupported"),
    )


def profile_payload(df: DataFrame) -> DataFrame:
    """Add ``payload``: the flat fields of a record minus envelope fields."""
    return df.withColumn("payload", F.map_filter(F.col("flat"), lambda k, v: ~k.isin(*NON_PAYLOAD_FIELDS)))


def clean(log: DataFrame, settings: ProjectSettings) -> DataFrame:
    """Whole cleaning stage over distinct log positions: one row per message.

    The result carries the reject reason of the cleaning rules (``reason``), the
    typed envelope, the flat field map and the route of each kept record.
    """
    df = parse_log(log)
    df = validate_envelope(df)
    df = filter_project(df, settings.project_id)
    df = coerce_envelope(df)
    df = top_level_fields(df, settings)
    df = property_outcomes(df, settings)
    df = resolve_name_clashes(df)
    df = flatten_properties(df, settings)
    df = route_by_type(df, settings)
    df = profile_payload(df)
    reason = (
        F.when(F.col("envelope_reason").isNotNull(), F.col("envelope_reason"))
        .when(F.col("project_outcome") == "bad_project_id", "bad_project_id")
        .when(F.col("project_outcome") == "dropped", F.lit(None).cast("string"))
        .when(F.col("route") == "bad_time", "bad_time")
        .when(F.col("route") == "unsupported", "unsupported_type")
        .when(
            (F.col("type") == "track_signup") & (F.col("original_id").isNull() | F.col("user_id").isNull()),
            "incomplete_signup",
        )
    )
    return df.withColumn("reason", reason)


# Columns of the cleaned record table that later stages read; the intermediate
# maps of each rule are recomputed from the log by the inspection queries.
RECORD_COLUMNS = [
    "topic", "partition", "offset", "log_ts", "value", "source_pos", "seq",
    "envelope_reason", "project_id_read", "project_outcome",
    "distinct_id", "type", "event", "time_ms", "user_id", "original_id", "is_login",
    "flat", "route", "reason",
]


def record_table(cleaned: DataFrame) -> DataFrame:
    """The columns of ``clean`` worth storing: envelope, routing, reason and the flat field map.

    The raw text stays only with messages that are refused, or may still be when
    no user is found for them. For events it would double what is written.
    """
    may_be_refused = F.col("reason").isNotNull() | (F.col("route") == "users")
    return cleaned.withColumn("value", F.when(may_be_refused, F.col("value"))).select(*RECORD_COLUMNS)


def kept(records: DataFrame) -> DataFrame:
    """Records of the configured project that passed the envelope and project checks."""
    return records.filter(F.col("project_outcome") == "kept")


def events_branch(records: DataFrame) -> DataFrame:
    """Records stored as events: event types of the project with readable time."""
    return records.filter(F.col("route").isin("events", "events_and_users"))


def users_branch(records: DataFrame) -> DataFrame:
    """Records sent to the users side: signups (with user updates) and profile changes."""
    return records.filter(F.col("route").isin("events_and_users", "users"))
