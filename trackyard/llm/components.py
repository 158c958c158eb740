"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackyard.llm.storage import saved


def connected(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node reachable, for every linked node.

    ``links`` has columns ``a`` and ``b`` (long). Each round takes the smallest
    label among neighbours and then the label's own label, so chains shorten
    by halves; it ends when no label changes.
    """
    both = saved(
        links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).where("a is not null and b is not null").distinct(),
        "links",
    )
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")), "labels")
    total = _total(labels)
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("near_node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, F.col("node") == F.col("near_node")).select(
            "node", F.least("component", "near").alias("component")
        )
        above = labels.select(F.col("node").alias("above_node"), F.col("component").alias("above"))
        labels = saved(
            lower.join(above, F.col("component") == F.col("above_node")).select(
                "node", F.least("component", "above").alias("component")
            ),
            "labels",
        )
        before, total = total, _total(labels)
        if total == before:
            return labels


def _total(labels: DataFrame) -> object:
    """Labels only fall, so an unchanged sum means that none changed."""
    return labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
