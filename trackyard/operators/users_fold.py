"""Fold a batch of cleaned records onto a users snapshot.

The same fold serves the batch job (the stored table plus the whole log) and
every micro-batch of the users stream (the previous snapshot plus the batch).
Only snapshot rows that a batch record can reach — by user id, or by a device
or login id the batch names — take part in the replay; all other rows are
carried over unchanged, so a micro-batch costs in proportion to what it
touches, not to the size of the table.

The snapshot keeps each row's raw property values (JSON) and the order of its
last write, so that folding batch by batch gives the same table as folding the
whole log at once. Typed columns are derived from the raw values when the
table is read.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from trackyard.functions.convert import to_declared
from trackyard.operators import identity as I
from trackyard.operators.replay import REPLAY_INPUT_COLUMNS, payload_json, replay, stored_props_json
from trackyard.operators.stretches import fold_properties
from trackyard.settings import PROFILE_TYPES

SNAPSHOT_COLUMNS = ["id", "first_id", "second_id", "source_pos", "synced_at", "w0", "w1", "w2", "w3", "props"]


def snapshot_from_store(user_store: DataFrame, prop_columns: list[str]) -> DataFrame:
    """A stored users table as a snapshot: raw property values, last write ordered by its ``seq``."""
    return user_store.select(
        "id", "first_id", "second_id", "source_pos", "synced_at",
        F.lit(0).cast("bigint").alias("w0"), F.coalesce(F.col("seq"), F.lit(0)).cast("bigint").alias("w1"),
        F.lit(0).cast("bigint").alias("w2"), F.lit(0).cast("bigint").alias("w3"),
        stored_props_json(prop_columns).alias("props"),
    )


def replay_records(records: DataFrame, only_signups: bool = False) -> DataFrame:
    """Records the users side replays: identity writes, complete signups and profile changes."""
    o = [F.lit(1).alias("phase"), F.lit(1).cast("bigint").alias("o0"), F.col("seq").alias("o1"),
         F.col("partition").cast("bigint").alias("o2"), F.col("offset").alias("o3")]
    null_s = F.lit(None).cast("string")
    sig = records.filter(
        (F.col("route") == "events_and_users") & (F.col("type") == "track_signup")
        & F.col("original_id").isNotNull() & F.col("user_id").isNotNull()
    ).select(*o, F.lit("signup").alias("rtype"), F.col("user_id").alias("uid"), F.lit(None).cast("boolean").alias("flag"),
             "distinct_id", "original_id", "source_pos", null_s.alias("payload"))
    if only_signups:
        out = sig
    else:
        ident = records.filter(
            F.col("route").isin("events", "events_and_users") & (F.col("type") == "track")
            & F.col("user_id").isNotNull() & F.col("is_login").isNotNull()
        ).select(*o, F.lit("identity").alias("rtype"), F.col("user_id").alias("uid"), F.col("is_login").alias("flag"),
                 "distinct_id", null_s.alias("original_id"), "source_pos", null_s.alias("payload"))
        prof = records.filter((F.col("route") == "users") & F.col("type").isin(*PROFILE_TYPES)).select(
            *o, F.col("type").alias("rtype"), F.col("user_id").alias("uid"), F.lit(None).cast("boolean").alias("flag"),
            "distinct_id", null_s.alias("original_id"), "source_pos", payload_json(F.col("payload")).alias("payload"))
        out = ident.unionByName(sig).unionByName(prof)
    return out.withColumn("first_id", null_s).withColumn("second_id", null_s)


PROPERTY_CHANGES = tuple(t for t in PROFILE_TYPES if t != "profile_delete")


def _collapse_partition(batches, keep_first: bool):
    """Drop identity writes that the next relevant record overwrites unobserved.

    Rows arrive sorted by (component, phase, order) within the partition. A
    write of (user, flag, id) is dropped when the next record for the same
    (user, flag) in its component is an identical write and no reader (a signup
    or a profile record resolved by distinct id) of the component comes between
    them. With ``keep_first`` the first write of such a run stays too, for
    callers that ask when a value began. Rows are emitted once their fate is
    known; the replay sorts again.

    Property changes of a known user only tell the replay when the user was last
    written, so the last of such a run stands for it. Unsets, which create no
    user, form runs of their own. ``keep_first`` keeps all property changes.

    Property changes without a user id that follow one another under one distinct
    id all reach the same user. The first and the last of such a run go to the
    replay. The others only get the position of the first as ``like``, so a device
    that sends most records of a component costs one task little.
    """
    pending: dict = {}  # (user, flag or kind of change) -> last write, and whether it is already out
    component = None
    columns = None
    run = None  # [distinct id, position of the first record, last record unless that is the first]
    for pdf in batches:
        columns = list(pdf.columns)
        ci = {c: i for i, c in enumerate(columns)}
        out = []
        for row in pdf.itertuples(index=False, name=None):
            comp = row[ci["component"]]
            t = row[ci["rtype"]]
            uid = row[ci["uid"]]
            unnamed = t in PROPERTY_CHANGES and uid is None and not keep_first
            if run and comp == component and unnamed and run[0] == row[ci["distinct_id"]]:
                if run[2]:
                    out.append((*run[2][:-1], run[1]))
                run[2] = row
                continue
            if run and run[2]:
                out.append(run[2])
            run = [row[ci["distinct_id"]], row[ci["source_pos"]], None] if unnamed else None
            if comp != component:
                out.extend(last for last, is_out in pending.values() if not is_out)
                pending = {}
                component = comp
            if t == "identity":
                key = (uid, row[ci["flag"]])
                prev, is_out = pending.get(key, (None, True))
                begins = prev is None or prev[ci["distinct_id"]] != row[ci["distinct_id"]]
                if begins and not is_out:
                    out.append(prev)
                if begins and keep_first:
                    out.append(row)
                pending[key] = (row, begins and keep_first)
                continue
            if t in PROPERTY_CHANGES and uid is not None and not keep_first:
                pending[uid, "unset" if t == "profile_unset" else "change"] = (row, False)
                continue
            if t == "signup" or (t in PROFILE_TYPES and uid is None):
                out.extend(last for last, is_out in pending.values() if not is_out)
                pending = {}
            elif t == "profile_delete":
                # A write after a delete begins a new row, so it starts a run of its own.
                for key in ((uid, True), (uid, False), (uid, "unset"), (uid, "change")):
                    last, is_out = pending.pop(key, (None, True))
                    if not is_out:
                        out.append(last)
            out.append(row)
        yield pd.DataFrame(out, columns=columns)
    left = [last for last, is_out in pending.values() if not is_out]
    if run and run[2]:
        left.append(run[2])
    if left:
        yield pd.DataFrame(left, columns=columns)


def collapse(inputs: DataFrame, partitions: int, keep_first: bool = False) -> DataFrame:
    """Remove unobservable repeated writes; exact, and split across range partitions.

    Rows with a value in the added last column ``like`` need no replay: they reach
    the user that the record at that position reaches.

    Range partitioning on (component, order) splits even a component holding a
    large share of all records over many tasks.
    """
    keys = ["component", "phase", "o0", "o1", "o2", "o3"]
    inputs = inputs.withColumn("uid", F.col("uid").cast("string")).withColumn("like", F.lit(None).cast("string"))
    ranged = (inputs.repartitionByRange(partitions, *keys) if partitions else inputs.repartitionByRange(*keys))
    ranged = ranged.sortWithinPartitions(*keys)
    return ranged.mapInPandas(lambda batches: _collapse_partition(batches, keep_first), ranged.schema)


def touched_rows(snapshot: DataFrame, log_inputs: DataFrame) -> DataFrame:
    """Snapshot rows a batch can read or write: by user id, or by a device or login id it names."""
    uids = log_inputs.filter(F.col("uid").isNotNull()).select(F.col("uid").alias("k_id")).distinct()
    names = log_inputs.select(F.col("distinct_id").alias("k")).unionByName(
        log_inputs.select(F.col("original_id").alias("k"))).filter(F.col("k").isNotNull()).distinct()
    by_id = snapshot.join(uids, snapshot["id"] == uids["k_id"], "left_semi")
    by_first = snapshot.join(names, snapshot["first_id"] == names["k"], "left_semi")
    by_second = snapshot.join(names, snapshot["second_id"] == names["k"], "left_semi")
    return by_id.unionByName(by_first).unionByName(by_second).dropDuplicates(["id"])


def _only(payload: Column, names: tuple[str, ...]) -> Column:
    """A payload's JSON text with the named properties alone."""
    return F.to_json(F.map_filter(F.from_json(payload, "map<string,string>"), lambda k, v: k.isin(*names)))


def _identity(df: DataFrame, name: str) -> DataFrame:
    return df


def fold_users(snapshot: DataFrame, log_inputs: DataFrame, *, ids_only: bool, partitions: int, at,
               materialize=_identity, watched: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Apply ``log_inputs`` (from ``replay_records``) to ``snapshot``; return (new snapshot, outcomes).

    Outcomes hold one row per profile record ('resolve': id and method) and per
    signup ('insert' or 'merge'), and a 'version' for every change of an id or of a
    ``watched`` property if any are named. ``materialize(df, name)`` stores an
    intermediate result (a table write or a checkpoint) and returns it read back.
    """
    touched = materialize(touched_rows(snapshot, log_inputs), "touched")
    rec_edges = log_inputs.filter(F.col("uid").isNotNull() & F.col("distinct_id").isNotNull()).select(
        F.col("uid").alias("u"), F.col("distinct_id").alias("n"))
    sig_edges = log_inputs.filter(F.col("uid").isNotNull() & F.col("original_id").isNotNull()).select(
        F.col("uid").alias("u"), F.col("original_id").alias("n"))
    row_edges = touched.filter(F.col("first_id").isNotNull()).select(F.col("id").alias("u"), F.col("first_id").alias("n")).unionByName(
        touched.filter(F.col("second_id").isNotNull()).select(F.col("id").alias("u"), F.col("second_id").alias("n")))
    edges = materialize(rec_edges.unionByName(sig_edges).unionByName(row_edges).distinct(), "edges")
    # Every user id of the batch is a node, even one whose records name no other id.
    nodes = touched.select("id").unionByName(log_inputs.filter(F.col("uid").isNotNull()).select(F.col("uid").alias("id")))
    users = I.connected_users(edges, nodes)
    names = edges.join(users, "u").groupBy("n").agg(F.min("label").alias("label"))

    stored_in = touched.select(
        F.lit(0).alias("phase"), "w0", "w1", "w2", "w3", F.lit("stored").alias("rtype"), F.col("id").alias("uid"),
        F.lit(None).cast("boolean").alias("flag"), F.lit(None).cast("string").alias("distinct_id"),
        F.lit(None).cast("string").alias("original_id"), "source_pos", F.col("props").alias("payload"), "first_id", "second_id",
    ).withColumnsRenamed({"w0": "o0", "w1": "o1", "w2": "o2", "w3": "o3"})
    rows = stored_in.unionByName(log_inputs)
    by_user = rows.filter(F.col("uid").isNotNull()).join(
        users.select(F.col("u").alias("uid"), F.col("label").alias("component")), "uid", "left")
    by_name = rows.filter(F.col("uid").isNull()).join(
        names.select(F.col("n").alias("distinct_id"), F.col("label").alias("component")), "distinct_id", "left")
    inputs = by_user.unionByName(by_name)
    # Property values cross into Python only where every version of them is asked for.
    inputs = inputs.withColumn("payload", _only(F.col("payload"), watched) if watched else F.lit(None).cast("string"))

    unknown = inputs.filter(F.col("component").isNull()).select(
        F.lit("resolve").alias("out"), F.lit(None).cast("bigint").alias("id"), F.col("source_pos").alias("rec_pos"),
        F.lit("unknown_user").alias("method"))
    profiles = log_inputs.filter(F.col("rtype").isin(*PROFILE_TYPES))
    known = profiles.filter(F.col("uid").isNotNull()).select(
        F.lit("resolve").alias("out"), F.col("uid").alias("id"), F.col("source_pos").alias("rec_pos"),
        F.lit("user_id").alias("method"))
    steps = materialize(collapse(inputs.filter(F.col("component").isNotNull()), partitions, bool(watched)), "steps")
    out = replay(steps.filter(F.col("like").isNull()).select(*REPLAY_INPUT_COLUMNS), ids_only, watched)
    out = materialize(out, "replayed")
    # One row per log record: joins with them are shuffled, as a broadcast would pass them all through the driver.
    resolved = out.filter(F.col("out") == "resolve")
    alike = steps.filter(F.col("like").isNotNull()).select(F.col("source_pos").alias("own_pos"), F.col("like").alias("rec_pos")).join(
        resolved.select("rec_pos", "out", "id", "method").hint("merge"), "rec_pos").drop("rec_pos").withColumnRenamed("own_pos", "rec_pos")
    outcomes = out.filter(~F.col("out").isin("row", "stretch")).unionByName(
        alike.unionByName(unknown).unionByName(known), allowMissingColumns=True)

    reached = resolved.select("rec_pos", "id").unionByName(alike.select("rec_pos", "id"))
    found = reached.filter(F.col("id").isNotNull()).select(
        F.col("rec_pos").alias("source_pos"), F.col("id").alias("found_id"))
    changes = profiles.filter(F.col("uid").isNotNull()).withColumn("id", F.col("uid")).unionByName(
        profiles.filter(F.col("uid").isNull()).join(
            found.hint("merge"), "source_pos").withColumnRenamed("found_id", "id"))
    if ids_only:
        changes = changes.limit(0)
    props = fold_properties(touched, changes, out.filter(F.col("out") == "stretch"))
    replayed = out.filter(F.col("out") == "row").drop("props").join(props, "id", "left").withColumn(
        "props", F.coalesce("props", F.lit("{}")))
    old = touched.select(F.col("id").alias("old_id"), F.col("synced_at").alias("old_synced_at"))
    replayed = replayed.join(old, replayed["id"] == old["old_id"], "left").select(
        "id", "first_id", "second_id", "source_pos",
        F.when(F.col("written"), F.lit(at).cast("timestamp")).otherwise(F.col("old_synced_at")).alias("synced_at"),
        "w0", "w1", "w2", "w3", "props",
    )
    untouched = snapshot.join(touched.select("id"), "id", "left_anti").select(*SNAPSHOT_COLUMNS)
    return materialize(untouched.unionByName(replayed), "snapshot"), materialize(outcomes, "outcomes")


def typed_properties(states: DataFrame, columns, prop_columns: list[tuple[str, str]], zone: str) -> DataFrame:
    """``columns`` of user states, and typed property columns converted from the raw values in ``props``."""
    texts = F.from_json(F.col("props"), "map<string,string>")
    pm = F.transform_values(texts, lambda k, v: F.call_function("try_parse_json", v))
    return states.withColumn("pm", pm).select(*columns, *[to_declared(F.col("pm")[c], t, zone).alias(c) for c, t in prop_columns])


def typed_users(snapshot: DataFrame, prop_columns: list[tuple[str, str]], zone: str) -> DataFrame:
    """Users rows with typed property columns."""
    return typed_properties(snapshot, ("id", "first_id", "second_id", "source_pos", "synced_at"), prop_columns, zone)
