"""Jobs that bring users and their events together: cohort flags, profiles as of an event, and erasure.

One user id may hold a large share of all events. Events are therefore counted per
user and day, or cut by the minute of arrival, before anything is put in order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from trackyard.plans.activity import PAYMENT_EVENT, _day, _known
from trackyard.plans.jobs import reject_log
from trackyard.plans.pipeline import Pipeline, pipeline
from trackyard.plans.users import profile_versions, users

PROFILE_COLUMNS = ("d_utm_source", "d_city", "gender", "age", "incomelevel", "points")
#: Slots that share the stored events of one user.
STORED_SLOTS = 1000


# -- cohorts -----------------------------------------------------------------


def cohort_flags(people: DataFrame, events: DataFrame, as_of: date) -> DataFrame:
    """Cohort flags of every user: ``people`` has ``id`` and ``second_id``, ``events`` ``user_id``, ``day``, ``type`` and ``event``.

    Flags are 1 or 0, and null where the day they start from is unknown or a day
    they look at lies after ``as_of``. Later events are ignored.
    """
    days = events.filter(F.col("day") <= F.lit(as_of)).groupBy("user_id", "day").agg(
        F.max(F.col("type") == "track_signup").alias("signed_up"), F.max(F.col("event") == PAYMENT_EVENT).alias("paid"))
    begun = days.groupBy("user_id").agg(
        F.min("day").alias("activated_on"), F.min(F.when(F.col("signed_up"), F.col("day"))).alias("registered_on"))
    active, registered = (F.date_diff("day", start) for start in ("activated_on", "registered_on"))

    def any_day(found: Column) -> Column:
        return F.coalesce(F.max(found.cast("bigint")), F.lit(0).cast("bigint"))

    seen = days.join(begun, "user_id").groupBy("user_id", "activated_on", "registered_on").agg(
        any_day(active == 1).alias("day1"), any_day(active == 7).alias("day7"),
        any_day(F.col("paid") & (registered == 0)).alias("paid_first"), any_day(F.col("paid") & (registered >= 0)).alias("paid_since"),
        any_day(registered.between(1, 7)).alias("came_back"))

    def known(start: str, after: int, flag: Column) -> Column:
        return F.when(F.date_add(start, after) <= F.lit(as_of), flag)

    return people.select("id", "second_id").join(seen, F.col("id") == F.col("user_id"), "left").select(
        "id", "activated_on", "registered_on", F.col("second_id").isNull().cast("bigint").alias("unregistered"),
        known("activated_on", 1, F.col("day1")).alias("retained_day1"),
        known("activated_on", 7, F.col("day7")).alias("retained_day7"),
        known("registered_on", 0, F.col("paid_first")).alias("paid_signup_day"),
        known("registered_on", 0, 1 - F.col("paid_since")).alias("never_paid"),
        known("registered_on", 7, 1 - F.col("came_back")).alias("lost_after_signup"))


def with_flags(people: DataFrame, flags: DataFrame) -> DataFrame:
    """A users table with the flags as columns; flags of an earlier run are replaced, other columns stay."""
    return people.drop(*[name for name in flags.columns if name != "id"]).join(flags, "id", "left")


def user_cohorts(spark: SparkSession, folder: str, as_of: date = date(2026, 10, 31)) -> DataFrame:
    """Write the users table with cohort flags and give the flags of every user."""
    p = pipeline(spark, folder)
    people = users(spark, folder).users_table
    events = _known(p).select("user_id", "type", "event", _day(F.col("time"), p).alias("day"))
    flags = cohort_flags(people, events, as_of)
    written = p.materializer("tables")(with_flags(people, flags), "users_with_cohorts")
    return written.select(*flags.columns)


# -- profiles as of an event ----------------------------------------------------


def _position(number: int) -> Column:
    """Partition (0) or offset (1) of a log row."""
    return F.split("source_pos", "_")[number].cast("bigint")


def as_of_arrival(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Every event with ``state``, the last version of its ``id`` at or before its place in arrival order.

    Both sides have ``id``, ``slot`` (long) and ``at``, whose order within an id agree;
    ``versions`` has a ``state``. Only the last version of each slot is carried on to
    later slots, so the events of one id are ordered slot by slot in many tasks.
    """
    ends = versions.groupBy("id", "slot").agg(F.max_by("state", "at").alias("state"))
    used = events.select("id", "slot").distinct().withColumn("state", F.lit(None).cast(versions.schema["state"].dataType))
    slots = used.unionByName(ends).groupBy("id", "slot").agg(F.max("state").alias("state"), F.count("*").alias("n"))
    earlier = Window.partitionBy("id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select("id", "slot", F.last("state", ignorenulls=True).over(earlier).alias("state")).filter("state is not null")
    known = versions.select("id", "slot", "at", "state").unionByName(carried.withColumn("at", F.lit(None).cast(versions.schema["at"].dataType)))
    own = F.struct(*[name for name in events.columns if name not in ("id", "slot", "at")])
    rows = events.select("id", "slot", "at", own.alias("own")).unionByName(known, allowMissingColumns=True)
    # Nulls come first, so a carried state opens its slot; a version comes before the event of the same message.
    order = Window.partitionBy("id", "slot").orderBy("at", F.col("own").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("state", F.last("state", ignorenulls=True).over(order)).filter("own is not null")
    return found.select("id", "own.*", "state")


def events_with_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored event with its sender's profile as it stood when the event arrived.

    The sender is the user id before signups claimed the event. Stored events came
    before the log, so they meet the stored profiles.
    """
    p = pipeline(spark, folder)
    shown = ["source_pos", "event", "time", "user_id"]
    rows = p.events_table.withColumn("id", F.col("old_user_id"))
    minute = F.expr("seq div 60000000")
    # Stored profiles lie in the first slot of their user, stored events in the next ones.
    share = F.pmod(F.xxhash64("row_id", "time"), F.lit(STORED_SLOTS)) - STORED_SLOTS
    events = rows.filter(F.col("id").isNotNull()).select(
        "id", F.when(F.col("stored"), share).otherwise(minute).alias("slot"),
        F.struct(F.when(F.col("stored"), 0).otherwise(F.col("seq")).alias("seq"), _position(0).alias("partition"),
                 _position(1).alias("offset")).alias("at"), *shown)
    versions = profile_versions(users(spark, folder)).select(
        "id", F.when(F.col("w0") == 0, -STORED_SLOTS - 1).otherwise(F.expr("w1 div 60000000")).alias("slot"),
        F.struct(F.col("w1").alias("seq"), F.col("w2").alias("partition"), F.col("w3").alias("offset")).alias("at"),
        F.struct("version", "deleted", *PROFILE_COLUMNS).alias("state"))
    found = as_of_arrival(events, versions)
    state = F.when(~F.col("state.deleted"), F.col("state"))
    named = found.select(*shown, F.col("id").alias("profile_id"), state.alias("state"))
    unnamed = rows.filter(F.col("id").isNull()).select(*shown, F.col("id").alias("profile_id"))
    return named.unionByName(unnamed, allowMissingColumns=True).select(
        *shown, "profile_id", *[F.col(f"state.{name}").alias(name) for name in ("version", *PROFILE_COLUMNS)])


# -- erasure -------------------------------------------------------------------


def last_deletes(p: Pipeline, resolved: DataFrame) -> DataFrame:
    """Users whose profile was deleted: ``deleted_id``, ``n_deletes`` and ``until``, the place of the last delete in the log."""
    deletes = resolved.filter(F.col("type") == "profile_delete")
    found = deletes.groupBy(F.col("resolved_id").alias("deleted_id")).agg(
        F.count("*").alias("n_deletes"), F.max(F.struct("seq", F.col("partition").cast("bigint").alias("partition"), "offset")).alias("until"))
    # Read back, the table has a known size, by which Spark chooses between a broadcast and a shuffle.
    return p.materializer("erasure")(found, "deletes")


def erasable(events: DataFrame, deletes: DataFrame) -> DataFrame:
    """Events with ``deleted_id``, their user if it was ever deleted, and ``erased``, whether that happened after they arrived."""
    place = F.struct("seq", _position(0).alias("partition"), _position(1).alias("offset"))
    before = F.col("stored") | (place < F.col("until"))
    return events.join(deletes.drop("n_deletes"), F.col("user_id") == F.col("deleted_id"), "left").withColumn(
        "erased", F.coalesce(F.col("deleted_id").isNotNull() & before, F.lit(False))).drop("until")


def blanked(rejects: DataFrame, places: DataFrame, deletes: DataFrame) -> DataFrame:
    """Refused messages without the text of those that name a deleted user and arrived before the last delete.

    Refused text may be broken, so every number behind a ``user_id`` in it counts.
    """
    named = F.array_distinct(F.regexp_extract_all("value", F.lit(r'"user_id"\s*:\s*"?(-?[0-9]{1,19})'), 1))
    texts = rejects.join(places, "source_pos")
    hits = texts.select("source_pos", "at", F.explode(named).alias("named")).join(
        deletes, F.expr("try_cast(named as bigint)") == F.col("deleted_id")).filter(F.col("at") < F.col("until"))
    hits = hits.select("source_pos").distinct().withColumn("blank", F.lit(True))
    return rejects.join(hits, "source_pos", "left").withColumn("value", F.when(F.col("blank").isNull(), F.col("value"))).drop("blank")


def erase_deleted_users(spark: SparkSession, folder: str) -> DataFrame:
    """Write the events and rejects without what deleted users left before their last delete, and count it per user.

    What goes follows from the deletes in the log alone, so a later run over the same
    log erases the same events again.
    """
    p = pipeline(spark, folder)
    deletes = last_deletes(p, users(spark, folder).resolved_profiles())
    write = p.materializer("erasure")
    marked = erasable(p.events_table, deletes)
    write(marked.filter(~F.col("erased")).drop("erased", "deleted_id", "stored", "old_user_id"), "events")
    places = p.records.select("source_pos", F.struct("seq", F.col("partition").cast("bigint").alias("partition"), "offset").alias("at"))
    write(blanked(reject_log(spark, folder), places, deletes), "rejects")
    days = marked.filter(F.col("deleted_id").isNotNull()).groupBy("deleted_id", "erased", "date").agg(F.count("*").alias("n"))
    counts = days.groupBy("deleted_id").agg(
        F.sum(F.when(F.col("erased"), F.col("n"))).alias("n_erased"), F.sum(F.when(~F.col("erased"), F.col("n"))).alias("n_kept"),
        F.count(F.when(F.col("erased"), F.col("date"))).alias("n_dates"))
    none = F.lit(0).cast("bigint")
    return deletes.join(counts, "deleted_id", "left").select(
        F.col("deleted_id").alias("id"), "n_deletes", *[F.coalesce(name, none).alias(name) for name in ("n_erased", "n_kept", "n_dates")])
