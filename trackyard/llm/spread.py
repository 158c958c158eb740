"""Joins in which one key may hold a large share of all rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds this share of all rows, so at most 1000 keys are.
HOT_SHARE = 0.001
#: Tasks that share the rows of a hot key.
SHARES = 64


def join_facts(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Every row with the columns that ``facts`` has for its key, or nulls.

    ``facts`` has one row per key. The rows of a hot key go to many tasks by a
    hash of all their columns, and its facts go to each of those. Only the hot
    keys, at most 1000, are broadcast. ``rows`` is read twice.
    """
    sizes = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    total = rows.agg(F.greatest(F.count("*"), F.lit(1)).alias("n")).first()["n"]
    hot = F.broadcast(sizes.where(F.col("_n") >= HOT_SHARE * total).select(key, F.lit(True).alias("_hot")))
    share = F.pmod(F.xxhash64(*rows.columns), F.lit(SHARES)).cast("int")
    spread = rows.join(hot, key, "left").withColumn("_share", F.when(F.col("_hot"), share).otherwise(0)).drop("_hot")
    shares = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(SHARES - 1))).otherwise(F.array(F.lit(0)))
    repeated = facts.join(hot, key, "left").withColumn("_share", F.explode(shares)).drop("_hot")
    return spread.join(repeated, [key, "_share"], "left").drop("_share")
