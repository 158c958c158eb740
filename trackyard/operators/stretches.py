"""Property values of users whose rows were deleted or merged on the way.

The identity replay cuts such lives into stretches. The changes of one property
within one stretch have a closed form, computed by partial aggregation, however
many records a user has. Only where merges join stretches are their few results
combined in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from trackyard.operators.profiles import fold_changes, increased, value_text
from trackyard.operators.replay import START
from trackyard.settings import IDENTITY_COLUMNS

_ORDER = "struct<o0:bigint,o1:bigint,o2:bigint,o3:bigint>"


def placed(changes: DataFrame, stretches: DataFrame) -> DataFrame:
    """Changes with the user (``root``) and step their values end up in; those lost to a delete are left out.

    A user's changes and the beginnings of their stretches are read in one order, each
    change belonging to the last stretch begun. So work grows with their number,
    even for a user who is deleted or merged again and again.
    """
    start = F.struct(*[F.col(f"w{i}").alias(f"o{i}") for i in range(4)]).cast(_ORDER)
    begun = stretches.select("id", start.alias("ord"), F.struct("root", "first_step", "step").alias("begun"))
    rows = begun.unionByName(changes, allowMissingColumns=True)
    in_order = Window.partitionBy("id").orderBy("ord", F.col("begun").isNull())
    last = F.last("begun", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.withColumn("at", last).filter(F.col("begun").isNull())
    return found.filter(F.col("at").isNull() | F.col("at.root").isNotNull()).select(
        F.coalesce("at.root", "id").alias("root"), F.coalesce("at.first_step", F.lit(0)).alias("first_step"),
        F.coalesce("at.step", F.lit(0)).alias("step"), "type", "ord", "payload")


def _final_value() -> Column:
    """Final value of a property from its ``steps`` in order: each starts from the last value it inherits."""

    def take(values: Column, s: Column) -> Column:
        before = F.try_element_at(F.filter(values, lambda v: v["step"] >= s["first_step"]), F.lit(-1))["text"]
        value = F.when(before.isNull() | s["reset"], s["fresh"]).otherwise(increased(before, s["incs"]))
        left = F.filter(values, lambda v: v["step"] < s["first_step"])
        return F.filter(F.array_append(left, F.struct(s["step"].alias("step"), value.alias("text"))),
                        lambda v: v["text"].isNotNull())

    none = F.array().cast("array<struct<step:bigint,text:string>>")
    merged = F.try_element_at(F.aggregate("steps", none, take), F.lit(-1))["text"]
    return F.when(F.size("steps") == 1, F.col("steps")[0]["fresh"]).otherwise(merged)


def fold_properties(stored: DataFrame, changes: DataFrame, stretches: DataFrame) -> DataFrame:
    """Properties (``id``, ``props`` as JSON) after applying ``changes`` to the ``stored`` rows.

    ``changes`` are profile records with the ``id`` they resolve to, and
    ``stretches`` what the replay reports of deletes and merges.
    """
    at_start = F.struct(*[F.lit(v) for v in START]).cast(_ORDER)
    rows = stored.select("id", F.lit("profile_set").alias("type"), at_start.alias("ord"), F.col("props").alias("payload"))
    rows = rows.unionByName(changes.filter(F.col("rtype") != "profile_delete").select(
        "id", F.col("rtype").alias("type"), F.struct("o0", "o1", "o2", "o3").cast(_ORDER).alias("ord"), "payload"))
    ops = placed(rows, stretches).select(
        "root", "first_step", "step", "type", "ord", F.explode(F.from_json("payload", "map<string,string>")).alias("name", "text"))
    counts = (F.col("type") == "profile_unset") | (F.col("text").isNotNull() & (F.col("text") != "null"))
    ops = ops.filter(~F.col("name").isin(*IDENTITY_COLUMNS) & counts).withColumn(
        "value", F.call_function("try_parse_json", F.col("text")))
    steps = fold_changes(ops, ["root", "first_step", "step", "name"]).withColumn("fresh", value_text())
    values = steps.groupBy("root", "name").agg(
        F.array_sort(F.collect_list(F.struct("step", "first_step", "reset", "fresh", "incs"))).alias("steps"))
    values = values.select("root", "name", _final_value().alias("text"))
    entries = F.array_sort(F.collect_list(F.struct("name", "text")))
    return values.filter(F.col("text").isNotNull()).groupBy(F.col("root").alias("id")).agg(
        F.to_json(F.map_from_entries(entries)).alias("props"))
