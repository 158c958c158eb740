"""Conversion of JSON field values to table column types."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from trackyard.functions import json as J


def to_declared(v: Column, data_type: str, zone: str) -> Column:
    """Convert a value to a declared column type; NULL when absent or unconvertible.

    string takes text as is and other scalars as their JSON spelling; double takes
    numbers or numeric text; bigint takes integers, booleans as 1/0, integer text,
    or 'yyyy-MM-dd HH:mm:ss.SSS' text as epoch milliseconds read in ``zone``;
    array<string> takes lists of text. No trimming anywhere.
    """
    text = J.get(v, "string")
    dt = data_type.lower()
    if dt == "string":
        return J.scalar_text(v)
    if dt == "double":
        return (
            F.when(J.is_number(v), J.get(v, "double"))
            .when(J.is_text(v) & text.rlike(J.NUMERIC_TEXT), text.try_cast("double"))
        )
    if dt in ("bigint", "long", "int", "integer"):
        local = F.call_function("try_to_timestamp", text, F.lit(J.DATETIME_PATTERN))
        out = (
            F.when(J.is_integer(v), J.get(v, "bigint"))
            .when(J.is_boolean(v), F.when(J.get(v, "boolean"), F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
            .when(J.is_text(v) & text.rlike(J.INTEGER_TEXT), text.try_cast("bigint"))
            .when(J.is_text(v) & text.rlike(J.DATETIME_TEXT), F.unix_millis(F.to_utc_timestamp(local, zone)))
        )
        return out if dt in ("bigint", "long") else out.try_cast(dt)
    if dt == "boolean":
        return F.when(J.is_boolean(v), J.get(v, "boolean"))
    if dt == "array<string>":
        return F.when(J.is_text_list(v), J.get(v, "array<string>"))
    if dt == "variant":
        return F.when(J.kind(v) != "null", v)
    return J.get(v, dt)


def to_new_column(v: Column, data_type: str) -> Column:
    """Convert a value to the type of a newly added column.

    text to string, numbers to double, booleans to boolean, lists of text to
    array<string>, anything non-null to variant.
    """
    k = J.kind(v)
    if data_type == "string":
        return F.when(k == "string", J.get(v, "string"))
    if data_type == "double":
        return F.when(k.isin("integer", "number"), J.get(v, "double"))
    if data_type == "boolean":
        return F.when(k == "boolean", J.get(v, "boolean"))
    if data_type == "array<string>":
        return F.when(J.is_text_list(v), J.get(v, "array<string>"))
    return F.when(k.isNotNull() & (k != "null"), v)


def new_column_type(v: Column) -> Column:
    """Type a new column gets from a value: string, double, boolean, array<string> or variant."""
    k = J.kind(v)
    return (
        F.when(k == "string", "string")
        .when(k.isin("integer", "number"), "double")
        .when(k == "boolean", "boolean")
        .when(J.is_text_list(v), "array<string>")
        .otherwise("variant")
    )
