"""What each document filter removes, alone and behind the others.

Five filters can run in 120 orders, and what one removes depends on those before
it. Each document fails a set of them whatever the order. So documents are
counted by that set, and the counts of at most 32 sets per source give every
step of every order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackyard.llm.term_matrix import row_sums, term_matrix

#: A: too few words. B: too few different words. C: too many capitals. D: a symbol. E: the same text as another document.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SYMBOLS = "[#$%&*|]"


def failed_filters(documents: DataFrame) -> DataFrame:
    """Which of the filters A to D every document fails, a bit each from A up.

    Takes ``doc_id``, ``text`` and ``source``; returns ``doc_id``, ``part``,
    ``print`` (the digest of the text) and ``fails``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    row = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("print"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > MOST_CAPITALS_PERCENT * F.length(text)).alias("c"),
        text.rlike(SYMBOLS).alias("d"),
    )
    matrix, _ = term_matrix(documents.select(row.alias("row"), text.alias("text")))
    few = F.col("n_words") < LEAST_WORDS
    same = 100 * F.col("n_distinct") < LEAST_DISTINCT_PERCENT * F.col("n_words")
    bits = [F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate((few, same, F.col("row.c"), F.col("row.d")))]
    return row_sums(matrix).select("row.doc_id", "row.part", "row.print", sum(bits[1:], bits[0]).alias("fails"))


def _with_copies(judged: DataFrame) -> DataFrame:
    """Documents counted by part, labels and the filters they fail, E among them.

    Equal texts fail the same of A to D, so thousands of copies become one row
    per part before they meet.
    """
    copies = judged.groupBy("print", "part", "fails", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    order = Window.partitionBy("print").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic")
    stays = F.when(F.row_number().over(order) == 1, 1).otherwise(0).cast("long")
    placed = copies.select("part", "fails", "good", "toxic", "n", stays.alias("stays"))
    split = F.array(
        F.struct(F.col("fails").alias("fails"), F.col("stays").alias("n")),
        F.struct((F.col("fails") + (1 << FILTERS.index("E"))).alias("fails"), (F.col("n") - F.col("stays")).alias("n")),
    )
    return placed.select("part", "good", "toxic", F.inline(split)).where("n > 0")


def _steps() -> tuple[list[tuple[str, int]], np.ndarray, np.ndarray]:
    """Every step of every order, the bit of its filter, and the bits of those before it."""
    names, own, before = [], [], []
    for order in map("".join, permutations(FILTERS)):
        bits = [1 << FILTERS.index(letter) for letter in order]
        for step in range(len(order)):
            names.append((order, step + 1))
            own.append(bits[step])
            before.append(sum(bits[:step]))
    return names, np.array(own), np.array(before)


def _effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, own, before = _steps()
    fails = np.arange(1 << len(FILTERS))[:, None]
    failing, earlier = (fails & own) > 0, (fails & before) > 0
    removed, redundant, kept = failing & ~earlier, failing & earlier, ~failing & ~earlier
    orders, steps = pa.array([order for order, _ in names]), pa.array([step for _, step in names], pa.int32())
    for batch in batches:
        for part, sets in zip(batch.column("part"), batch.column("sets"), strict=True):
            n, good, toxic = np.zeros((3, len(fails)), np.int64)
            for found in sets.as_py():
                n[found["fails"]], good[found["fails"]], toxic[found["fails"]] = found["n"], found["good"], found["toxic"]
            gone = n @ removed
            total = {bit: gone[own == bit].sum() for bit in set(own.tolist())}
            counts = (n @ kept, gone, n @ redundant, n[own], good @ removed, toxic @ removed, [total[bit] for bit in own.tolist()])
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.as_py()] * len(names)), orders, steps, *(pa.array(column, pa.int64()) for column in counts)],
                names=["part", "filter_order", "step", *EFFECTS],
            )


EFFECTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of every filter at every step of every order, by source.

    Takes documents (``doc_id``, ``text``, ``source``) and labels (``doc_id``,
    ``quality``, ``toxic``); other columns are ignored. Returns ``part`` (the
    source), ``filter_order``, ``step`` and, as numbers of documents: ``kept``
    after the step, ``removed`` by it, ``redundant`` (fail it, but were gone),
    ``unique_fails`` (fail this filter only), ``good_lost`` and ``toxic_lost``
    (removed though good, removed and toxic), and ``shapley``, what the filter
    removes in all orders together.

    A null text is empty and a null source an empty string. Of equal texts the
    one with the smallest id passes filter E; of rows that share that id too,
    one does. Several labels of one document count if any of them is 1. An empty
    table of documents gives an empty result.
    """

    def any_is_one(name: str) -> Column:
        return F.max(F.when(F.col(name) == 1, 1).otherwise(0)).alias(name)

    own = labels.select(F.col("doc_id").cast("long").alias("labelled"), F.col("quality").alias("good"), "toxic")
    own = own.groupBy("labelled").agg(any_is_one("good"), any_is_one("toxic"))
    judged = failed_filters(documents).join(own, F.col("doc_id") == F.col("labelled"), "left").fillna(0, ["good", "toxic"])
    sets = _with_copies(judged).groupBy("part", "fails").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )
    parts = sets.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("sets"))
    columns = ", ".join(f"{name} long" for name in EFFECTS)
    return parts.mapInArrow(_effects, f"part string, filter_order string, step int, {columns}")
