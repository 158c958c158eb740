"""Column expressions over parsed JSON (Spark VARIANT values).

All helpers build JVM-side expressions, so they stay inside whole-stage codegen
and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F



# Text that reads as a number: optional sign, digits with an optional fraction, optional exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Text that reads as a signed integer.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Text of digits only.
DIGIT_TEXT = r"^[0-9]+$"
# Datetime text accepted for integer columns, read as epoch milliseconds.
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"
DATETIME_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"


def as_object(v: Column) -> Column:
    """A variant holding a JSON object as map<string, variant>, else NULL."""
    return F.call_function("try_variant_get", v, F.lit("$"), F.lit("map<string,variant>"))


# Leading word of a variant schema name, mapped to its JSON kind.
_KINDS = {
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "BIGINT": "integer",
    "INT": "integer",
    "SMALLINT": "integer",
    "TINYINT": "integer",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "FLOAT": "number",
}


def _kind_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in _KINDS.items() for x in kv])


def kind(v: Column) -> Column:
    """JSON kind of a variant: object, array, string, boolean, integer, number, null; NULL if absent.

    One ``schema_of_variant`` call and one map lookup, to keep generated code small.
    """
    schema = F.call_function("schema_of_variant", v)
    word = F.substring_index(F.substring_index(schema, "<", 1), "(", 1)
    return F.try_element_at(_kind_map(), word)


def _schema(v: Column) -> Column:
    return F.call_function("schema_of_variant", v)


# Tests for one kind compare the schema name itself, which is much faster than to look its kind up.


def is_text(v: Column) -> Column:
    return _schema(v) == "STRING"


def is_boolean(v: Column) -> Column:
    return _schema(v) == "BOOLEAN"


def is_integer(v: Column) -> Column:
    """True for a JSON integer within signed 64 bits."""
    return _schema(v) == "BIGINT"


def is_number(v: Column) -> Column:
    """True for any JSON number, integers included."""
    return _schema(v).isin("BIGINT", "DOUBLE", "FLOAT") | F.startswith(_schema(v), F.lit("DECIMAL("))


def is_text_list(v: Column) -> Column:
    """True when the variant is a JSON list whose items are all text (an empty list counts)."""
    s = F.call_function("schema_of_variant", v)
    return F.coalesce(
        (s == "ARRAY<STRING>")
        & ~F.exists(F.call_function("try_variant_get", v, F.lit("$"), F.lit("array<variant>")),
                    lambda x: F.call_function("is_variant_null", x))
        | ((s == "ARRAY<VOID>") & (F.size(F.call_function("try_variant_get", v, F.lit("$"), F.lit("array<variant>"))) == 0)),
        F.lit(False),
    )


def get(v: Column, type_name: str) -> Column:
    """try_variant_get of the whole variant as a Spark type."""
    return F.call_function("try_variant_get", v, F.lit("$"), F.lit(type_name))


def to_json(v: Column) -> Column:
    """Compact JSON text of a variant."""
    return F.to_json(v)


def read_long(v: Column) -> Column:
    """A JSON integer within signed 64 bits, read exactly; NULL for anything else."""
    return F.when(is_integer(v), get(v, "bigint"))


def read_text(v: Column) -> Column:
    """JSON text as sent; NULL for non-text values."""
    return F.when(is_text(v), get(v, "string"))


def read_long_or_text(v: Column, text_pattern: str) -> Column:
    """A JSON integer, or text matching ``text_pattern`` that fits in 64 bits."""
    t = get(v, "string")
    return (
        F.when(is_integer(v), get(v, "bigint"))
        .when(is_text(v) & t.rlike(text_pattern), t.try_cast("bigint"))
    )


def scalar_text(v: Column) -> Column:
    """Text as sent, or the JSON spelling of any other scalar; NULL for objects, lists, null."""
    return F.when(is_text(v), get(v, "string")).when(is_boolean(v) | is_number(v), F.to_json(v))


def plain_number_text(v: Column) -> Column:
    """Text as sent, or a JSON number in plain decimal (42 gives '42')."""
    return (
        F.when(is_text(v), get(v, "string"))
        .when(is_integer(v), get(v, "bigint").cast("string"))
        .when(is_number(v), F.to_json(v))
    )


def is_scalar(v: Column) -> Column:
    return F.coalesce(is_text(v) | is_boolean(v) | is_number(v), F.lit(False))
