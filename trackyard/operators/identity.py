"""Identity stitching: link anonymous device activity to the users who sign up.

A record-at-a-time pipeline looks each signup up in its tables; here each such
lookup becomes a keyed aggregate or an equi-join. Hot keys (a placeholder device sending a
large share of all rows) are collapsed by partial aggregation before any
shuffle, and the remaining skew on joins is split by adaptive skew-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trackyard.operators.clean import order_key


def signups(events: DataFrame) -> DataFrame:
    """Signup events copied aside: one row per track_signup with a text event."""
    return events.filter((F.col("type") == "track_signup") & F.col("event").isNotNull()).select(
        "source_pos", "distinct_id", "original_id", "user_id", "time_ms", "seq", "partition", "offset"
    )


def complete_signups(sig: DataFrame) -> DataFrame:
    """Signups that can stitch: both the claimed device and the user id are present."""
    return sig.filter(F.col("original_id").isNotNull() & F.col("user_id").isNotNull())


def last_signup_per_device(sig: DataFrame) -> DataFrame:
    """The last signup (arrival order) claiming each device id.

    ``max_by`` aggregates partially on each task first, so a device claimed many
    times still moves one row per task through the shuffle.
    """
    s = complete_signups(sig).withColumn("ord", order_key())
    return s.groupBy("original_id").agg(
        F.max_by(F.struct("user_id", "source_pos", "ord"), F.col("ord")).alias("s")
    ).select(
        F.col("original_id").alias("s_device"),
        F.col("s.user_id").alias("s_user_id"),
        F.col("s.source_pos").alias("s_pos"),
        F.col("s.ord").alias("s_ord"),
    )


def backfill(events: DataFrame, sig: DataFrame) -> DataFrame:
    """Give each event the user id of the last signup claiming its device, if that signup is later.

    ``events`` needs ``distinct_id``, ``user_id`` and ``ord`` (NULL for stored rows,
    which precede every log record). Adds ``old_user_id``, ``user_id`` (after
    backfill) and ``signup_pos``.
    """
    last = last_signup_per_device(sig)
    j = events.join(last, events["distinct_id"] == last["s_device"], "left")
    applies = F.col("s_device").isNotNull() & (F.col("ord").isNull() | (F.col("s_ord") > F.col("ord")))
    return (
        j.withColumn("old_user_id", F.col("user_id"))
        .withColumn("user_id", F.when(applies, F.col("s_user_id")).otherwise(F.col("user_id")))
        .withColumn("signup_pos", F.when(applies, F.col("s_pos")))
        .drop("s_device", "s_user_id", "s_pos", "s_ord")
    )


def identity_writes(events: DataFrame) -> DataFrame:
    """Identity writes of tracked events: (user_id, flag, distinct_id, order, source_pos).

    Only type 'track' with a user id and a boolean login flag writes an identity.
    """
    return events.filter(
        (F.col("type") == "track") & F.col("user_id").isNotNull() & F.col("is_login").isNotNull()
    ).select("user_id", "is_login", "distinct_id", "source_pos", order_key().alias("ord"))


def upsert_identities(events: DataFrame, users: DataFrame) -> DataFrame:
    """Latest login id (second_id) and anonymous id (first_id) per user over the stored users.

    A per-user ``max_by`` for each side, pre-aggregated map-side, then one full
    outer join with the stored table on ``id``.
    """
    w = identity_writes(events)
    latest = w.groupBy("user_id").agg(
        F.max_by(F.col("distinct_id"), F.when(F.col("is_login"), F.col("ord"))).alias("login_id"),
        F.max_by(F.col("distinct_id"), F.when(~F.col("is_login"), F.col("ord"))).alias("device_id"),
    )
    u = users.select("id", "first_id", "second_id")
    j = u.join(latest, u["id"] == latest["user_id"], "full_outer")
    return j.select(
        F.coalesce(F.col("id"), F.col("user_id")).alias("id"),
        F.coalesce(F.col("device_id"), F.col("first_id")).alias("first_id"),
        F.coalesce(F.col("login_id"), F.col("second_id")).alias("second_id"),
    )


def identity_edges(kept: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (user, name) links from records, signups and stored user rows.

    Deduplicating first turns the millions of rows of a hot device into one edge.
    """
    rec = kept.filter(F.col("user_id").isNotNull() & F.col("distinct_id").isNotNull()).select(
        F.col("user_id").alias("u"), F.col("distinct_id").alias("n")
    )
    sig = kept.filter(
        (F.col("type") == "track_signup") & F.col("user_id").isNotNull() & F.col("original_id").isNotNull()
    ).select(F.col("user_id").alias("u"), F.col("original_id").alias("n"))
    first = users.filter(F.col("first_id").isNotNull()).select(F.col("id").alias("u"), F.col("first_id").alias("n"))
    second = users.filter(F.col("second_id").isNotNull()).select(F.col("id").alias("u"), F.col("second_id").alias("n"))
    return rec.unionByName(sig).unionByName(first).unionByName(second).distinct()


def connected_users(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Label every user with the smallest user id of its connected component.

    Min-label propagation over the bipartite user-name graph: each round moves
    labels user -> name -> user with two joins and two aggregates, then jumps
    every label to its own label's label, so long chains converge in a
    logarithmic number of rounds. Each round is checkpointed to the shared
    checkpoint folder, which keeps plans small and lets a lost executor
    recompute only the current round.
    """
    nodes = edges.select("u").unionByName(users.select(F.col("id").alias("u"))).distinct()
    labels = nodes.select("u", F.col("u").alias("label")).checkpoint(eager=True)
    while True:
        by_name = edges.join(labels, "u").groupBy("n").agg(F.min("label").alias("label"))
        cand = edges.join(by_name, "n").groupBy("u").agg(F.min("label").alias("cand"))
        near = labels.join(cand, "u", "left").select(
            "u", F.least("label", "cand").alias("label"), F.col("label").alias("before")).checkpoint(eager=True)
        # Labels only fall, and a label's own label can only be lower if some label fell.
        if near.filter(F.col("label") != F.col("before")).isEmpty():
            return labels
        parent = near.select(F.col("u").alias("label"), F.col("label").alias("grand"))
        labels = near.join(parent, "label", "left").select("u", F.least("label", "grand").alias("label")).checkpoint(eager=True)


def identity_components(kept: DataFrame, users: DataFrame) -> DataFrame:
    """Connected identity clusters over user ids and distinct-id texts, one row per node.

    A distinct id that no record or stored row links to a user forms a
    component of its own, with no user id to label it.
    """
    edges = identity_edges(kept, users).checkpoint(eager=True)
    labels = connected_users(edges, users)
    user_nodes = labels.select(F.lit("user").alias("node_kind"), F.col("u").cast("string").alias("node"), F.col("label").alias("component_id"))
    linked = edges.join(labels, "u").groupBy("n").agg(F.min("label").alias("component_id"))
    names = kept.filter(F.col("distinct_id").isNotNull()).select(F.col("distinct_id").alias("n")).distinct()
    lonely = names.join(linked.select("n"), "n", "left_anti").select("n", F.lit(None).cast("bigint").alias("component_id"))
    name_nodes = linked.unionByName(lonely).select(F.lit("name").alias("node_kind"), F.col("n").alias("node"), "component_id")
    nodes = user_nodes.unionByName(name_nodes)
    sizes = nodes.filter(F.col("component_id").isNotNull()).groupBy("component_id").agg(F.count("*").alias("component_size"))
    return nodes.join(sizes, "component_id", "left").select(
        "node_kind", "node", "component_id", F.coalesce(F.col("component_size"), F.lit(1)).cast("bigint").alias("component_size"))


def shared_devices(kept: DataFrame, users: DataFrame) -> DataFrame:
    """Device ids claimed by two or more accounts, from signups and stored user rows."""
    sig = kept.filter(
        (F.col("type") == "track_signup") & F.col("user_id").isNotNull() & F.col("original_id").isNotNull()
    ).select(F.col("original_id").alias("device_id"), F.col("user_id").alias("account"), F.lit(1).alias("is_signup"))
    stored = users.filter(F.col("first_id").isNotNull() & F.col("second_id").isNotNull()).select(
        F.col("first_id").alias("device_id"), F.col("id").alias("account"), F.lit(0).alias("is_signup")
    )
    claims = sig.unionByName(stored)
    agg = claims.groupBy("device_id").agg(
        F.count_distinct("account").alias("n_accounts"),
        F.array_sort(F.collect_set("account")).alias("accounts"),
        F.sum("is_signup").cast("bigint").alias("n_signups"),
    )
    return agg.filter(F.col("n_accounts") >= 2)
