"""How people use the app: visits, purchase funnel, retention and revenue per channel.

All reports read the stitched events table, so what someone did before signing
up counts for their account. One user id may hold a large share of all rows;
each report brings such a user down to a few rows before it orders or joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from trackyard.plans.pipeline import Pipeline, pipeline
from trackyard.plans.users import users

FUNNEL_STEPS = ("ViewProduct", "AddToCart", "SubmitOrder", "PayOrder")
SESSION_GAP_MINUTES = 30
PAYMENT_EVENT = "PayOrder"


def _known(p: Pipeline) -> DataFrame:
    return p.events_table.filter(F.col("user_id").isNotNull())


def _day(time: Column, p: Pipeline) -> Column:
    """Calendar day in the project's zone; stored times are shifted back by the project's offset."""
    micros = F.unix_micros(time) + 1000 * p.settings.time_offset_ms
    return F.to_date(F.from_utc_timestamp(F.timestamp_micros(micros), p.settings.zone))


def user_sessions(spark: SparkSession, folder: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Visits of every user: events that follow each other by at most ``gap_minutes``.

    Events are first joined to stretches within each hour and then the
    stretches to sessions, so a very busy user is spread over many tasks.
    """
    gap = gap_minutes * 60_000_000
    rows = _known(pipeline(spark, folder)).select("user_id", "distinct_id", F.unix_micros("time").alias("at"))
    rows = rows.withColumn("hour", F.floor(F.col("at") / 3_600_000_000))

    def numbered(frame: DataFrame, keys: list[str], start: str, end: str, name: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(start, end)
        begins = F.coalesce((F.col(start) - F.lag(end).over(order) > gap).cast("int"), F.lit(1))
        marked = frame.withColumn("begins", begins)
        return marked.withColumn(name, F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("begins")

    stretch = ["user_id", "hour", "stretch"]
    parts = numbered(rows, ["user_id", "hour"], "at", "at", "stretch").groupBy(*stretch, "distinct_id").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"))
    stretches = parts.groupBy(*stretch).agg(F.min("first").alias("start"), F.max("last").alias("end"))
    sessions = numbered(stretches, ["user_id"], "start", "end", "session").select(*stretch, "session")
    return parts.join(sessions, stretch).groupBy("user_id", "session").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"), F.timestamp_micros(F.max("last")).alias("session_end"),
        F.sum("n").alias("n_events"), F.count_distinct("distinct_id").alias("n_distinct_ids"),
    ).drop("session")


def purchase_funnel(spark: SparkSession, folder: str, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Users who reach each step in order, by the day they started, and their mean time from the first step.

    Each step is reached at the earliest event of its name at or after the step before.
    """
    p = pipeline(spark, folder)
    rows = _known(p).filter(F.col("event").isin(*steps)).select("user_id", "event", "time")
    reached = rows.filter(F.col("event") == steps[0]).groupBy("user_id").agg(F.min("time").alias("t1"))
    for number, name in enumerate(steps[1:], 2):
        own = rows.filter(F.col("event") == name).groupBy("user_id", "time").count()
        later = own.join(reached, "user_id").filter(F.col("time") >= F.col(f"t{number - 1}"))
        reached = reached.join(later.groupBy("user_id").agg(F.min("time").alias(f"t{number}")), "user_id", "left")
    each = F.explode(F.array(*[
        F.struct(F.lit(number).alias("step"), F.lit(name).alias("event"), F.col(f"t{number}").alias("at"))
        for number, name in enumerate(steps, 1)
    ]))
    took = (F.unix_micros("s.at") - F.unix_micros("t1")) / 1_000_000
    return reached.select(_day(F.col("t1"), p).alias("start_date"), "t1", each.alias("s")).groupBy(
        "start_date", "s.step", "s.event").agg(F.count("s.at").alias("n_users"), F.avg(took).alias("avg_seconds"))


def signup_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users who signed up on a day, how many are active on each later day."""
    p = pipeline(spark, folder)
    active = _known(p).groupBy("user_id", _day(F.col("time"), p).alias("day")).agg(
        F.max(F.col("type") == "track_signup").alias("signed_up"))
    signups = active.filter("signed_up").groupBy("user_id").agg(F.min("day").alias("signup_date"))
    sizes = signups.groupBy("signup_date").agg(F.count("*").alias("cohort_size"))
    later = active.join(signups, "user_id").filter(F.col("day") >= F.col("signup_date"))
    counts = later.groupBy("signup_date", F.date_diff("day", "signup_date").alias("day_n")).agg(F.count("*").alias("n_active"))
    return counts.join(sizes, "signup_date").select(
        "signup_date", "day_n", "cohort_size", "n_active", (F.col("n_active") / F.col("cohort_size")).alias("share"))


def channel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Users, buyers, payments and revenue per acquisition channel; null is the unknown channel."""
    profiles = users(spark, folder).users_table.select("id", F.col("d_utm_source").alias("channel"))
    payments = pipeline(spark, folder).events_table.filter(F.col("event") == PAYMENT_EVENT).groupBy("user_id").agg(
        F.count("*").alias("n_payments"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"))
    bought = payments.join(profiles, F.col("user_id") == F.col("id"), "left").select(
        "channel", F.lit(0).alias("user"), F.col("user_id").isNotNull().cast("int").alias("buyer"), "n_payments", "revenue")
    known = profiles.select("channel", F.lit(1).alias("user"), F.lit(0).alias("buyer"),
                            F.lit(0).cast("bigint").alias("n_payments"), F.lit(0.0).alias("revenue"))
    names = {"user": "n_users", "buyer": "n_buyers", "n_payments": "n_payments", "revenue": "revenue"}
    return bought.unionByName(known).groupBy("channel").agg(
        *[F.sum(column).alias(name) for column, name in names.items()])
