"""Open schema: find properties no table declares yet, type them, and widen the tables.

Properties stay in a map until the sink. New column names and types are found
with one keyed aggregate (``min_by`` over arrival order, partially aggregated
per task); only the resulting column list, which is bounded by the number of
distinct property names, is ever needed on the driver to write a wider table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trackyard.functions import json as J
from trackyard.functions.convert import new_column_type, to_new_column
from trackyard.operators.clean import order_key
from trackyard.settings import ENVELOPE_FIELDS, EVENT_SYSTEM_COLUMNS, USER_SYSTEM_COLUMNS

_EXCLUDED = sorted(set(ENVELOPE_FIELDS) | set(EVENT_SYSTEM_COLUMNS) | set(USER_SYSTEM_COLUMNS) | {"row_id", "id", "original_id"})


def field_values(records: DataFrame, table: str, column: str) -> DataFrame:
    """One row per (record, field) with a non-null value: table, name, value, order, source_pos."""
    e = records.select(
        F.lit(table).alias("table_name"), "source_pos", order_key().alias("ord"),
        F.explode(F.col(column)).alias("name", "value"),
    )
    return e.filter((J.kind(F.col("value")) != "null") & ~F.col("name").isin(*_EXCLUDED))


def evolve_schema(events_branch: DataFrame, profiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Columns seen in the log that neither table declares, with the type of their earliest value."""
    vals = field_values(events_branch, "events", "flat").unionByName(field_values(profiles, "users", "payload"))
    first = vals.groupBy("table_name", "name").agg(
        F.min_by(F.struct(new_column_type(F.col("value")).alias("data_type"), F.col("source_pos")), F.col("ord")).alias("f")
    )
    # The catalog lists declared columns only, so it is bounded by the table width.
    declared = F.broadcast(catalog.select("table_name", F.lower("column_name").alias("name")))
    return first.join(declared, ["table_name", "name"], "left_anti").select(
        "table_name", F.col("name").alias("column_name"), F.col("f.data_type").alias("data_type"),
        F.col("f.source_pos").alias("first_source_pos"),
    )


def widened_counts(events_branch: DataFrame, new_columns: DataFrame) -> DataFrame:
    """Per new events column: records that fill it, records whose value does not fit, records without it."""
    # Records of the branch as a scalar subquery: computed once, no join.
    total = events_branch.agg(F.count("*")).scalar()
    cols = new_columns.filter(F.col("table_name") == "events").select("column_name", "data_type")
    vals = events_branch.select(F.explode("flat").alias("column_name", "value")).filter(
        J.kind(F.col("value")) != "null"
    )
    # New columns are bounded by the number of distinct property names.
    j = vals.join(F.broadcast(cols), "column_name")
    dt = F.col("data_type")
    conv = (
        F.when(dt == "string", to_new_column(F.col("value"), "string").isNotNull())
        .when(dt == "double", to_new_column(F.col("value"), "double").isNotNull())
        .when(dt == "boolean", to_new_column(F.col("value"), "boolean").isNotNull())
        .when(dt == "array<string>", to_new_column(F.col("value"), "array<string>").isNotNull())
        .otherwise(F.lit(True))
    )
    agg = j.groupBy("column_name").agg(
        F.count(F.when(conv, 1)).alias("n_filled"), F.count(F.when(~conv, 1)).alias("n_unfit")
    )
    out = cols.join(agg, "column_name", "left")
    filled = F.coalesce(F.col("n_filled"), F.lit(0))
    unfit = F.coalesce(F.col("n_unfit"), F.lit(0))
    return out.select(
        "column_name", "data_type", filled.cast("bigint").alias("n_filled"), unfit.cast("bigint").alias("n_unfit"),
        (total - filled - unfit).cast("bigint").alias("n_null"),
    )
