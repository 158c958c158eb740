"""Profile changes as keyed aggregates, and change sets of the users table.

Each profile type has a closed form over the ordered records of one
(user, property): the latest value, the earliest value, a sum, or an ordered
concatenation. They are computed with ``groupBy`` and ``max_by``/``min_by``/
``sum``, which aggregate partially on every task before the shuffle, so a
heavy user never concentrates raw records in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from trackyard.functions import json as J
from trackyard.settings import IDENTITY_COLUMNS

_DEC = "decimal(38,12)"


def _ops(resolved: DataFrame, types: tuple[str, ...] | None = None) -> DataFrame:
    """One row per (record, payload property): id, name, value, type, ord. JSON nulls count in unsets only."""
    r = resolved if types is None else resolved.filter(F.col("type").isin(*types))
    e = r.select(
        F.col("resolved_id").alias("id"), "type", "ord", "source_pos", F.explode("payload").alias("name", "value")
    )
    counts = (F.col("type") == "profile_unset") | ~F.call_function("is_variant_null", F.col("value"))
    return e.filter(~F.col("name").isin(*IDENTITY_COLUMNS) & counts)


def _number(value: Column) -> Column:
    """A JSON number as a double and, where that loses nothing, as a decimal; null if it is no number."""
    double = F.when(J.kind(value).isin("integer", "number"), J.get(value, "double"))
    decimal = J.get(value, _DEC)
    return F.struct(double.alias("double"), F.when(decimal.cast("double") == double, decimal).alias("decimal"))


def _zero() -> Column:
    return F.struct(F.lit(0.0).alias("double"), F.lit(0).cast(_DEC).alias("decimal"))


def _sum(numbers: Column) -> Column:
    """Aggregate sum of ``_number`` structs: exact in decimals if all of them have one, else in doubles."""
    exact = F.count(numbers["double"]) == F.count(numbers["decimal"])
    return F.struct(F.sum(numbers["double"]).alias("double"), F.when(exact, F.try_sum(numbers["decimal"])).alias("decimal"))


def _add(left: Column, right: Column, as_type: str = "double") -> Column:
    """Two ``_number`` structs added, exactly if both have a decimal."""
    exact = F.try_add(left["decimal"], right["decimal"])
    return F.coalesce(exact.cast(as_type), (left["double"] + right["double"]).cast(as_type))


def stored_values(user_store: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Non-null stored property values: (id, name, value variant, numeric flag)."""
    if not columns:
        return user_store.select(F.col("id"), F.lit(None).cast("string").alias("name")).limit(0)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(f"`{c}`").cast("variant").alias("value"),
                 F.lit(t in ("double", "bigint", "int", "float")).alias("numeric"))
        for c, t in columns
    ]))
    return user_store.select("id", stack.alias("s")).select("id", "s.name", "s.value", "s.numeric").filter(
        F.col("value").isNotNull()
    )


def profile_set(resolved: DataFrame) -> DataFrame:
    """Latest value of each (id, name) over profile_set records."""
    o = _ops(resolved, ("profile_set",))
    return o.groupBy("id", "name").agg(F.max_by(F.to_json("value"), F.col("ord")).alias("value_json"))


def profile_set_once(resolved: DataFrame, user_store: DataFrame, columns) -> DataFrame:
    """Earliest set-once value of each (id, name) that has no stored value."""
    o = _ops(resolved, ("profile_set_once",))
    first = o.groupBy("id", "name").agg(F.min_by(F.to_json("value"), F.col("ord")).alias("value_json"))
    stored = stored_values(user_store, columns).select("id", "name")
    return first.join(stored, ["id", "name"], "left_anti")


def profile_increment(resolved: DataFrame, user_store: DataFrame, columns) -> DataFrame:
    """Stored number (0 when absent) plus the exact sum of numeric deltas, per (id, name)."""
    o = _ops(resolved, ("profile_increment",)).filter(J.kind(F.col("value")).isin("integer", "number"))
    sums = o.groupBy("id", "name").agg(_sum(_number(F.col("value"))).alias("delta"))
    stored = stored_values(user_store, columns).select(
        "id", "name", F.when(F.col("numeric"), _number(F.col("value"))).alias("base"), "numeric"
    )
    j = sums.join(stored, ["id", "name"], "left")
    blocked = F.col("numeric").isNotNull() & ~F.col("numeric")
    return j.filter(~blocked).select(
        "id", "name", _add(F.coalesce(F.col("base"), _zero()), F.col("delta")).alias("value")
    )


def profile_delete(resolved: DataFrame, user_store: DataFrame) -> DataFrame:
    """Ids named by deletes, whether they were stored, and how many deletes named them."""
    d = resolved.filter(F.col("type") == "profile_delete").groupBy(F.col("resolved_id").alias("id")).agg(
        F.count("*").alias("n_deletes")
    )
    ids = user_store.select("id").distinct().withColumn("existed", F.lit(True))
    return d.join(ids, "id", "left").select("id", F.coalesce(F.col("existed"), F.lit(False)).alias("existed"), "n_deletes")


def profile_append(resolved: DataFrame) -> DataFrame:
    """Replace mode: the list of the last valid append per (id, name)."""
    o = _ops(resolved, ("profile_append",)).filter(J.is_text_list(F.col("value")))
    return o.groupBy("id", "name").agg(F.max_by(J.get(F.col("value"), "array<string>"), F.col("ord")).alias("items"))


def profile_append_concat(resolved: DataFrame, user_store: DataFrame, columns) -> DataFrame:
    """Concat mode: the stored list followed by every valid append in arrival order."""
    o = _ops(resolved, ("profile_append",)).filter(J.is_text_list(F.col("value")))
    lists = o.groupBy("id", "name").agg(
        F.array_sort(F.collect_list(F.struct(F.col("ord"), J.get(F.col("value"), "array<string>").alias("items")))).alias("parts")
    )
    list_cols = [(c, t) for c, t in columns if t == "array<string>"]
    stored = stored_values(user_store, list_cols).select("id", "name", J.get(F.col("value"), "array<string>").alias("start"))
    j = lists.join(stored, ["id", "name"], "left")
    appended = F.flatten(F.transform(F.col("parts"), lambda p: p["items"]))
    return j.select("id", "name", F.concat(F.coalesce(F.col("start"), F.array().cast("array<string>")), appended).alias("items"))


def profile_unset(resolved: DataFrame, user_store: DataFrame, columns) -> DataFrame:
    """Properties named by unsets, and whether the stored row held a value for them."""
    o = _ops(resolved, ("profile_unset",)).select("id", "name").distinct()
    stored = stored_values(user_store, columns).select("id", "name", F.lit(True).alias("had"))
    return o.join(stored, ["id", "name"], "left").select(
        "id", "name", F.coalesce(F.col("had"), F.lit(False)).alias("had_value")
    )


def fold_changes(ops: DataFrame, keys: list[str]) -> DataFrame:
    """Fold the ordered changes (type, ord, value) of each key to what ``value_text`` and ``increased`` read.

    Everything before the last set, append or unset drops out, and so does that
    unset (``reset`` says that there was one of the three). What remains is the
    ``first`` change and the sum of all increments, ``incs``. Appends of anything
    but text lists and increments by anything but numbers change nothing.
    """
    numeric = J.kind(F.col("value")).isin("integer", "number")
    ops = ops.filter(F.when(F.col("type") == "profile_append", J.is_text_list(F.col("value")))
                     .when(F.col("type") == "profile_increment", F.coalesce(numeric, F.lit(False))).otherwise(True))
    resets = ops.filter(F.col("type").isin("profile_set", "profile_append", "profile_unset")).groupBy(*keys).agg(
        F.max("ord").alias("reset_ord"))
    ops = ops.join(resets, keys, "left").filter(F.col("reset_ord").isNull() | (F.col("ord") >= F.col("reset_ord")))
    first = F.struct(F.col("type").alias("type"), F.to_json("value").alias("json"), _number(F.col("value")).alias("num"),
                     numeric.alias("is_num"))
    return ops.groupBy(*keys).agg(
        F.min_by(first, F.when(F.col("type") != "profile_unset", F.col("ord"))).alias("first"),
        _sum(F.when(F.col("type") == "profile_increment", _number(F.col("value")))).alias("incs"),
        (F.count("reset_ord") > 0).alias("reset"),
    )


def _starts_numeric() -> Column:
    """Whether a fold starts from a number, so that increments count."""
    return (F.col("first.type") == "profile_increment") | F.col("first.is_num")


def _total(as_type: str) -> Column:
    """The number a fold starts from (0 for an increment) plus its increments."""
    start = F.when(F.col("first.type") == "profile_increment", _zero()).otherwise(F.col("first.num"))
    alone = start["double"].cast(as_type)
    return F.when(F.col("incs.double").isNull(), alone).otherwise(_add(start, F.col("incs"), as_type))


def value_text() -> Column:
    """JSON text of a fold's result where there was no value before; null if there is none after."""
    counted = F.col("incs.double").isNotNull() & _starts_numeric()
    return F.when(counted, F.to_json(_total("variant"))).otherwise(F.col("first.json"))


def increased(text: Column, incs: Column) -> Column:
    """JSON text of a value that was there before, plus a fold's increments if it is a number."""
    value = F.call_function("try_parse_json", text)
    counted = incs["double"].isNotNull() & J.kind(value).isin("integer", "number")
    return F.when(counted, F.to_json(_add(_number(value), incs, "variant"))).otherwise(text)


def apply_mutations(resolved: DataFrame, user_store: DataFrame, columns) -> DataFrame:
    """Final value of every property after folding all profile changes in order.

    Closed form: per id drop everything up to the last delete; per (id, name)
    drop everything before the last set, append or unset, then the unset itself;
    the earliest remaining operation gives the base (0 for an increment) and
    every remaining numeric increment is added, exactly.
    """
    low = F.struct(F.lit(-1).cast("bigint").alias("seq"), F.lit(-1).alias("partition"), F.lit(-1).cast("bigint").alias("offset"))
    ops = _ops(resolved, ("profile_set", "profile_set_once", "profile_increment", "profile_append", "profile_unset"))
    ops = ops.select("id", "name", "type", "ord", "value")
    stored = stored_values(user_store, columns).select(
        "id", "name", F.lit("profile_set").alias("type"), low.alias("ord"), "value"
    )
    ops = stored.unionByName(ops)
    deletes = resolved.filter(F.col("type") == "profile_delete").groupBy(F.col("resolved_id").alias("id")).agg(
        F.max("ord").alias("del_ord")
    )
    ops = ops.join(deletes, "id", "left").filter(F.col("del_ord").isNull() | (F.col("ord") > F.col("del_ord")))
    values = fold_changes(ops, ["id", "name"]).filter(F.col("first").isNotNull())
    values = values.select(
        "id", "name", F.when(_starts_numeric(), _total("double")).alias("value_num"),
        F.when(~_starts_numeric(), F.col("first.json")).alias("value_json"),
    )
    # Row existence: a row exists unless a delete is its last write other than unset.
    last_write = resolved.filter(F.col("type") != "profile_unset").groupBy(F.col("resolved_id").alias("id")).agg(
        F.max_by(F.col("type"), F.col("ord")).alias("last_type")
    )
    alive = values.join(last_write, "id", "left").filter(
        F.col("last_type").isNull() | (F.col("last_type") != "profile_delete")
    )
    return alive.select("id", "name", "value_num", "value_json")


def users_diff(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Ids added, deleted or updated between two users snapshots, with changed columns in order."""
    o = old.select("id", *[F.col(f"`{c}`").alias(f"o_{c}") for c in columns], F.lit(True).alias("in_old"))
    n = new.select("id", *[F.col(f"`{c}`").alias(f"n_{c}") for c in columns], F.lit(True).alias("in_new"))
    j = o.join(n, "id", "full_outer")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in columns
    ]))
    change = (
        F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "deleted")
        .when(F.size(diffs) > 0, "updated")
    )
    return j.select(
        "id", change.alias("change"),
        F.when(change == "updated", diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    ).filter(F.col("change").isNotNull())


def users_change_set(old: DataFrame, new: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(upserts, deletes): new rows of added or updated ids, and the deleted ids."""
    d = users_diff(old, new, columns)
    upserts = new.join(d.filter(F.col("change") != "deleted").select("id"), "id", "left_semi")
    deletes = d.filter(F.col("change") == "deleted").select("id")
    return upserts, deletes


def apply_change_set(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Snapshot touching only changed ids: untouched stored rows as they were, plus upserts."""
    upserts, deletes = users_change_set(old, new, columns)
    touched = upserts.select("id").unionByName(deletes)
    untouched = old.join(touched, "id", "left_anti")
    keep = [c for c in old.columns]
    return untouched.select(*keep).unionByName(upserts.select(*[c for c in keep if c in upserts.columns]), allowMissingColumns=True)
