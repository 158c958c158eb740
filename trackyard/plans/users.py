"""The users table: identity replay plus profile changes, and the queries built on it.

The batch job folds the whole log onto the stored table with
``trackyard.operators.users_fold``; the closed-form profile queries use the
user ids that fold resolves.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from trackyard.operators import profiles as P
from trackyard.operators.users_fold import (
    fold_users,
    replay_records,
    snapshot_from_store,
    typed_properties,
    typed_users,
)
from trackyard.plans.pipeline import _LOCK, Pipeline, once, pipeline
from trackyard.settings import PROFILE_TYPES, USER_SYSTEM_COLUMNS

USER_OUTPUT_PROPERTIES = (
    "d_first_visit_time", "d_utm_source", "d_city", "d_province", "d_name", "gender", "age", "incomelevel", "tags", "points",
)


class Users:
    """The users side of one pipeline run."""

    def __init__(self, p: Pipeline):
        self.p = p
        self.spark = p.spark

    @cached_property
    def stored_property_columns(self) -> list[tuple[str, str]]:
        declared = self.p.tables.declared_columns("users")
        return [(c, t) for c, t in declared if c != "id" and c not in USER_SYSTEM_COLUMNS]

    @property
    def snapshot0(self) -> DataFrame:
        return snapshot_from_store(self.p.user_store, [c for c, _ in self.stored_property_columns])

    def run(self, only_signups: bool = False, ids_only: bool = False, watched: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
        """Fold the log onto the stored table; (snapshot, outcomes), both written under the run folder."""
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        mode = "signups" if only_signups else ("ids_only" if ids_only else "full")
        write = self.p.materializer(f"users_{mode}")
        if only_signups:
            # Signups need only the envelope of the few messages that are such, so the record table isn't written for them.
            changes = write(replay_records(self.p.cleaned, only_signups), "signups")
        else:
            changes = replay_records(self.p.records)
        return fold_users(self.snapshot0, changes, ids_only=ids_only, partitions=parts, at=self.p.run_time, materialize=write,
                          watched=watched)

    @once
    def full(self) -> tuple[DataFrame, DataFrame]:
        return self.run()

    @once
    def ids_only(self) -> tuple[DataFrame, DataFrame]:
        return self.run(ids_only=True)

    @once
    def signups_only(self) -> tuple[DataFrame, DataFrame]:
        return self.run(only_signups=True)

    @once
    def versions(self) -> DataFrame:
        """Every change that a log record made to a user's ids or reported properties."""
        return self.run(watched=USER_OUTPUT_PROPERTIES)[1].filter(F.col("out") == "version")

    def typed(self, states: DataFrame, *columns: str) -> DataFrame:
        """The given columns of user states, and the reported properties with their declared types."""
        reported = [(c, t) for c, t in self.stored_property_columns if c in USER_OUTPUT_PROPERTIES]
        return typed_properties(states, columns, reported, self.p.settings.zone)

    def table(self, snapshot: DataFrame) -> DataFrame:
        return typed_users(snapshot, self.stored_property_columns, self.p.settings.zone)

    @once
    def users_table(self) -> DataFrame:
        return self.table(self.full[0])

    @property
    def resolved(self) -> DataFrame:
        """Resolution of every profile record: (source_pos, resolved_id, method)."""
        return self.full[1].filter(F.col("out") == "resolve").select(
            F.col("rec_pos").alias("source_pos"), F.col("id").alias("resolved_id"), "method")

    def resolved_profiles(self) -> DataFrame:
        """Profile records joined with their resolved user id (unknown users left out)."""
        r = self.p.records.filter((F.col("route") == "users") & F.col("type").isin(*PROFILE_TYPES))
        res = self.resolved.filter(F.col("resolved_id").isNotNull())
        return r.join(res, "source_pos").withColumn("ord", F.struct("seq", "partition", "offset"))


def users(spark: SparkSession, folder: str) -> Users:
    """The users side of the folder's current run."""
    return users_of(pipeline(spark, folder))


def users_of(p: Pipeline) -> Users:
    """The users side of a run."""
    with _LOCK:
        if not hasattr(p, "_users_side"):
            p._users_side = Users(p)
        return p._users_side


# -- queries -----------------------------------------------------------------


def users_table(spark: SparkSession, folder: str) -> DataFrame:
    """Current profile of every user after replaying the log onto the stored table."""
    return users(spark, folder).users_table


def merge_on_signup(spark: SparkSession, folder: str) -> DataFrame:
    """Users table after applying only the signups, in order, to the stored table."""
    u = users(spark, folder)
    t = u.table(u.signups_only[0])
    return t.select("id", "first_id", "second_id", "age", "points", "tags", "d_city")


def insert_on_signup(spark: SparkSession, folder: str) -> DataFrame:
    """Signups whose claimed device had no user row at their turn."""
    out = users(spark, folder).signups_only[1]
    return out.filter(F.col("out") == "insert").select(F.col("rec_pos").alias("source_pos"), "id", "first_id", "second_id")


def resolve_profile_id(spark: SparkSession, folder: str) -> DataFrame:
    """User id each profile record resolves to, and how."""
    return users(spark, folder).resolved


def signup_merges(spark: SparkSession, folder: str) -> DataFrame:
    """Every signup that moved a device's user row onto an account, with the moved row's id.

    An audit of identity merges: a device shared by two accounts shows up as a
    merge whose moved row belongs to the other account.
    """
    out = users(spark, folder).full[1]
    return out.filter(F.col("out") == "merge").select(
        F.col("rec_pos").alias("source_pos"), F.col("id").alias("user_id"), F.col("first_id").alias("device_id"),
        F.col("second_id").alias("login_id"), "moved_id")


def merge_chain_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, the device rows merged into it, numbered in order of arrival."""
    out = users(spark, folder).full[1]
    merges = out.filter((F.col("out") == "merge") & (F.col("moved_id") != F.col("id"))).select(
        "id", "w1", "w2", "w3", F.col("rec_pos").alias("source_pos"), F.col("first_id").alias("device_id"),
        F.col("moved_id").alias("merged_id"), F.col("moved_second").alias("merged_login"))
    steps = merges.groupBy("id").agg(F.count("*").alias("n_steps"))
    step = F.row_number().over(Window.partitionBy("id").orderBy("w1", "w2", "w3")).cast("bigint")
    return merges.withColumn("step", step).join(steps, "id").select(
        "id", "step", "n_steps", "source_pos", "device_id", "merged_id", "merged_login")


def profile_versions(u: Users) -> DataFrame:
    """Every version of every user's profile with its place in arrival order (``w0`` to ``w3``).

    The replay names each record that changed a user. Its raw values are typed
    here, and a version whose typed values equal those before it is left out.
    Versions with ``w0`` 0 come from the stored table.
    """
    order = ["w0", "w1", "w2", "w3"]
    shown = ["first_id", "second_id", *USER_OUTPUT_PROPERTIES]
    stored = u.snapshot0.select("id", "first_id", "second_id", F.lit(None).cast("string").alias("source_pos"),
                                F.lit(False).alias("deleted"), "props", *order)
    changes = u.versions.select("id", "first_id", "second_id", F.col("rec_pos").alias("source_pos"),
                                (~F.col("written")).alias("deleted"), "props", *order)
    states = u.typed(stored.unionByName(changes), "id", "source_pos", "deleted", "first_id", "second_id", *order)
    by_time = Window.partitionBy("id").orderBy(*order)
    state = F.struct("deleted", *shown)
    fresh = states.withColumn("same", F.lag(state).over(by_time).eqNullSafe(state)).filter(~F.col("same"))
    return fresh.withColumn("version", F.row_number().over(by_time).cast("bigint"))


def users_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every user's profile, with the time span in which it was valid."""
    versions = profile_versions(users(spark, folder))
    # Only rows taken from the stored table carry no log time.
    since = versions.withColumn("valid_from", F.when(F.col("w0") == 1, F.timestamp_micros("w1")))
    until = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return since.select("id", "version", "source_pos", "valid_from", until.alias("valid_to"), "deleted",
                        "first_id", "second_id", *USER_OUTPUT_PROPERTIES)


def project_ids_only(spark: SparkSession, folder: str) -> DataFrame:
    """Users table in ids-only mode: identity columns and the last write of each row."""
    return users(spark, folder).ids_only[0].select("id", "first_id", "second_id", "source_pos")


def users_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Ids added, deleted or updated by the users job, with the changed columns."""
    u = users(spark, folder)
    return P.users_diff(u.p.user_store, u.users_table, ["first_id", "second_id", *USER_OUTPUT_PROPERTIES])


def write_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users snapshot from keyed partial upserts and deletes applied to the stored table."""
    u = users(spark, folder)
    cols = ["first_id", "second_id", *USER_OUTPUT_PROPERTIES]
    snap = P.apply_change_set(u.p.user_store, u.users_table, cols)
    written = u.p.materializer("tables")(snap, "users_written")
    return written.select("id", "first_id", "second_id", "age", "points", "tags")


def profile_set(spark: SparkSession, folder: str) -> DataFrame:
    """Latest value of every property set by profile_set records, per user."""
    return P.profile_set(users(spark, folder).resolved_profiles())


def profile_set_once(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest set-once value of every property the stored user had no value for."""
    u = users(spark, folder)
    return P.profile_set_once(u.resolved_profiles(), u.p.user_store, u.stored_property_columns)


def profile_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Stored number (or 0) plus the exact sum of numeric increments, per user and property."""
    u = users(spark, folder)
    return P.profile_increment(u.resolved_profiles(), u.p.user_store, u.stored_property_columns)


def profile_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Users named by deletes, whether they were stored, and how many deletes named them."""
    u = users(spark, folder)
    return P.profile_delete(u.resolved_profiles(), u.p.user_store)


def profile_append(spark: SparkSession, folder: str) -> DataFrame:
    """Replace mode: the list of the last valid append, per user and property."""
    return P.profile_append(users(spark, folder).resolved_profiles())


def profile_append_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Concat mode: the stored list followed by every valid append in arrival order."""
    u = users(spark, folder)
    return P.profile_append_concat(u.resolved_profiles(), u.p.user_store, u.stored_property_columns)


def profile_unset(spark: SparkSession, folder: str) -> DataFrame:
    """Properties named by unsets, and whether the stored user held a value for them."""
    u = users(spark, folder)
    return P.profile_unset(u.resolved_profiles(), u.p.user_store, u.stored_property_columns)


def apply_mutations(spark: SparkSession, folder: str) -> DataFrame:
    """Final value of every property after folding all profile changes in arrival order."""
    u = users(spark, folder)
    return P.apply_mutations(u.resolved_profiles(), u.p.user_store, u.stored_property_columns)
