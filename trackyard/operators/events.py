"""Shaping events-branch records into stored event rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trackyard.functions.convert import to_declared
from trackyard.settings import ProjectSettings


def add_row_id(df: DataFrame) -> DataFrame:
    """Row id from the log position (32 hex digits).

    A redelivered message gets the same id, and identical payloads at different
    offsets get different ids, so replays never duplicate rows.
    """
    return df.withColumn(
        "row_id",
        F.md5(F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))),
    )


def shift_time(df: DataFrame, settings: ProjectSettings) -> DataFrame:
    """Stored event time: the instant ``time_ms`` minus the project's fixed offset."""
    return df.withColumn("time", F.timestamp_millis(F.col("time_ms") - F.lit(int(settings.time_offset_ms))))


def derive_date(df: DataFrame, settings: ProjectSettings) -> DataFrame:
    """Calendar day of the unshifted instant in the project's zone."""
    return df.withColumn("date", F.to_date(F.from_utc_timestamp(F.timestamp_millis(F.col("time_ms")), settings.zone)))


def conform_to_schema(df: DataFrame, columns: list[tuple[str, str]], settings: ProjectSettings) -> DataFrame:
    """One column per declared property column, matched to flat field names ignoring case."""
    return df.select(
        "*", *[to_declared(F.col("flat")[name.lower()], dtype, settings.zone).alias(name) for name, dtype in columns]
    )


def project_events(records: DataFrame, settings: ProjectSettings) -> DataFrame:
    """Event rows of events-branch records before backfill: envelope, time, date, lineage."""
    df = shift_time(records, settings)
    df = derive_date(df, settings)
    df = add_row_id(df)
    return df


def event_property_columns(declared: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Declared event columns that hold record properties (not key or bookkeeping columns)."""
    from trackyard.settings import EVENT_SYSTEM_COLUMNS

    key = {"distinct_id", "type", "event", "time", "row_id"}
    return [(c, t) for c, t in declared if c not in key and c not in EVENT_SYSTEM_COLUMNS]
