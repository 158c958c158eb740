"""Near-duplicate documents by SetSketch registers.

A document is the set of its five-word shingles. Its sketch has 128 registers;
each holds the smallest of exponentially distributed values over the shingles,
truncated to a power of a base, so sketches of parts merge by taking maxima
and equal registers grow more likely with the similarity of two sets.

1. Documents with equal sets form one class, represented by its smallest id.
2. Bands of four registers hash into buckets. Two sets of similarity 0.75 miss
   each other in all 32 bands once in 200,000 cases.
3. Classes that share a bucket gather in families. A family is cut into blocks
   of bounded size. Each block is compared in a task of its own, together with
   the family's head. Members that it connects to the head need no comparison
   with each other, so only the others meet the rest of the family, again
   block by block.
4. Inside a task, the joint likelihood of two sketches rules pairs out; the
   others are confirmed on the full sets. A task returns only links that
   connect something new, at most one fewer than its documents.
5. Links make connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackyard.llm.components import connected
from trackyard.llm.membership import bit_field, may_hold
from trackyard.llm.storage import saved
from trackyard.llm.words import codes_of, encoded, mixed, shingle_set

SHINGLE_WORDS = 5
#: Documents are linked from this similarity on, in hundredths.
SIMILARITY_PERCENT = 75
BAND_REGISTERS, BANDS = 4, 32
REGISTERS = BAND_REGISTERS * BANDS
#: Registers hold 1 - log(value) to this base, rounded down.
BASE = 1.02
#: Pairs whose most likely similarity is below this are not confirmed on full
#: sets: five standard errors below the threshold.
LIKELY = 0.75 - 5 * (0.75 * 0.25 / REGISTERS) ** 0.5
#: Shingles of one block of a family, on average.
BLOCK_SHINGLES = 250_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of shingle codes, as 16-bit integers.

    Every shingle is the seed of a random process with points at rising values,
    each dealt to a random register; a register keeps its smallest point. Only
    points up to a horizon are made, which is moved out if a register got none. An empty set gives the lowest register values.
    """
    if not len(shingles):
        return np.full(REGISTERS, np.iinfo(np.int16).min, np.int16)
    horizon = (np.log(REGISTERS) + 3) / len(shingles)
    while True:
        least = _least_points(shingles, horizon)
        if np.isfinite(least).all():
            return np.floor(1 - np.log(least) / np.log(BASE)).astype(np.int16)
        horizon *= 2


def _least_points(shingles: np.ndarray, horizon: float) -> np.ndarray:
    least = np.full(REGISTERS, np.inf, np.float32)
    width = max(2, int(horizon * REGISTERS) + 1)
    seeds, reached, drawn = shingles, np.zeros(len(shingles), np.float32), 0
    while len(seeds):
        steps = np.arange(drawn + 1, drawn + width + 1, dtype=np.uint64) * _STEP
        random = mixed(seeds[:, None] + steps[None, :])
        gaps = np.log(((random >> np.uint64(41)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-23)) * np.float32(-1 / REGISTERS)
        points = np.cumsum(gaps, axis=1) + reached[:, None]
        inside = points <= horizon
        np.minimum.at(least, (random[inside] & np.uint64(REGISTERS - 1)).astype(np.intp), points[inside])
        going = inside[:, -1]
        seeds, reached, drawn = seeds[going], points[going, -1], drawn + width
        width = 2
    return least


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band of registers."""
    values = sketch.reshape(BANDS, BAND_REGISTERS).astype(np.int64).view(np.uint64)
    key = mixed(np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP)
    for column in range(BAND_REGISTERS):
        key = mixed(key ^ values[:, column]) + _STEP
    return key.view(np.int64)


def likely(sketch: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, similarity: float = LIKELY) -> np.ndarray:
    """Whether the most likely similarity of one sketch with each other one is at least ``similarity``.

    The likelihood of the numbers of registers that are larger, smaller and
    equal has a single peak in the similarity, so the sign of its slope at
    ``similarity`` tells on which side the peak lies.
    """
    larger = (sketch > others).sum(axis=1)
    smaller = (sketch < others).sum(axis=1)
    share = size / (size + sizes)
    reachable = similarity < np.minimum(share / (1 - share), (1 - share) / share)
    scale = (BASE - 1) / BASE

    def chance(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        part = np.maximum(part, 1e-9)
        return -np.log1p(-part * scale) / np.log(BASE), scale / (1 - part * scale) / np.log(BASE)

    up, up_slope = chance(share - (1 - share) * similarity)
    down, down_slope = chance((1 - share) - share * similarity)
    up_slope, down_slope = -(1 - share) * up_slope, -share * down_slope
    equal = sketch.size - larger - smaller
    slope = larger * up_slope / up + smaller * down_slope / down - equal * (up_slope + down_slope) / np.maximum(1 - up - down, 1e-9)
    return reachable & (slope >= 0)


def _shingles(text: str | None) -> np.ndarray:
    return shingle_set(codes_of(encoded(text).lower().split()), SHINGLE_WORDS)


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, prints, keys = [], [], []
        for text in batch.column("text"):
            own = _shingles(text.as_py())
            counts.append(len(own))
            prints.append((int(own.sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(mixed(own ^ _STEP)))) if len(own) else (0, 0))
            keys.append(band_keys(registers(own)) if len(own) else np.empty(0, np.int64))
        ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
        both = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(counts, pa.int64()),
                pa.array(both[:, 0]),
                pa.array(both[:, 1]),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *keys]))),
            ],
            names=["doc_id", "n_shingles", "sum_print", "xor_print", "keys"],
        )


def _set_rows(batches: Iterator[pa.RecordBatch], field: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sketch and full set of the documents that may be in ``field``."""
    for batch in batches:
        wanted = batch.filter(pa.array(may_hold(field, batch.column("doc_id").to_numpy(zero_copy_only=False))))
        sketches, sets = [], []
        for text in wanted.column("text"):
            own = _shingles(text.as_py())
            sketches.append(registers(own).tobytes())
            sets.append(own.tobytes())
        yield pa.RecordBatch.from_arrays(
            [wanted.column("doc_id"), pa.array(sketches, pa.binary()), pa.array(sets, pa.binary())],
            names=["doc_id", "sketch", "codes"],
        )


def block_links(block: pa.Table) -> pa.Table:
    """Links (``a``, ``b``) that connect the documents of a block as all their links would.

    Where the block holds guests, only pairs of a guest and a member count.
    Else every document that is not connected to the first one is also given
    by itself, as ``a`` without ``b``.
    """
    block = block.sort_by("doc_id")
    ids, side = block.column("doc_id").to_numpy(), block.column("guest").to_numpy(zero_copy_only=False)
    sketches = np.frombuffer(b"".join(block.column("sketch").to_pylist()), np.int16).reshape(-1, REGISTERS)
    sets = block.column("codes").to_pylist()
    sizes = np.array([len(codes) // 8 for codes in sets])
    values, places = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    held, label, found = np.zeros(len(values), bool), np.arange(len(ids)), []
    across = side.min() != side.max()
    for own in range(len(ids) - 1):
        others = np.arange(own + 1, len(ids))
        others = others[label[others] != label[own]]
        if across:
            others = others[side[others] != side[own]]
        small, large = np.minimum(sizes[others], sizes[own]), np.maximum(sizes[others], sizes[own])
        others = others[100 * small >= SIMILARITY_PERCENT * large]
        if len(others):
            others = others[likely(sketches[own], sizes[own], sketches[others], sizes[others])]
        if not len(others):
            continue
        mine = places[ends[own] : ends[own + 1]]
        held[mine] = True
        for other in others:
            if label[other] != label[own]:
                shared = int(np.count_nonzero(held[places[ends[other] : ends[other + 1]]]))
                if 100 * shared >= SIMILARITY_PERCENT * (sizes[own] + sizes[other] - shared):
                    found.append((ids[own], ids[other]))
                    label[label == label[other]] = label[own]
        held[mine] = False
    pairs = np.array(found, np.int64).reshape(-1, 2)
    apart = ids[label != label[0]] if not across else ids[:0]
    a, b = [*pairs[:, 0].tolist(), *apart.tolist()], [*pairs[:, 1].tolist(), *[None] * len(apart)]
    family = block.column("family")[0].as_py()
    return pa.table({"family": pa.array([family] * len(a), pa.int64()), "a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Near-duplicate group of every document.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether it is that id).

    A null, empty or blank text has no shingles and no links. A text of fewer
    than five words is one shingle. Repeated rows share their group. Rows of
    one id with different texts are linked, as they are one document. Rows
    without an id are left out. An empty table gives an empty table.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.where("doc_id is not null")
    sketched = saved(
        texts.mapInArrow(_sketch_rows, "doc_id long, n_shingles long, sum_print long, xor_print long, keys array<long>"),
        "sketches",
    )
    prints = ["n_shingles", "sum_print", "xor_print"]
    classes = (
        sketched.where("n_shingles > 0").groupBy(*prints).agg(F.min("doc_id").alias("class_id"), F.first("keys").alias("keys"))
    )
    classes = saved(classes, "classes")
    families = saved(_families(classes), "families")
    links = _links(families, texts)
    copies = sketched.join(classes.drop("keys"), prints, "left").select("doc_id", "n_shingles", "class_id")
    lowest = copies.groupBy("doc_id").agg(F.min("class_id").alias("a"), F.max("class_id").alias("last")).where("a < last")
    repeated = copies.join(lowest, "doc_id").where("a < class_id").select("a", F.col("class_id").alias("b"))
    groups = connected(links.union(repeated))
    component = F.coalesce("component", "class_id", "doc_id")
    return copies.join(groups, copies.class_id == groups.node, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def _families(classes: DataFrame) -> DataFrame:
    """Classes that share a bucket, gathered under a common head: ``family``, ``doc_id``, ``n_shingles``.

    The head of a bucket is its smallest id. Heads that meet smaller heads in
    other buckets hand their members on to the smallest one, which keeps a
    group of copies in few families. Every pair that shares a bucket stays
    together in at least one family.
    """
    rows = classes.select("class_id", "n_shingles", F.explode("keys").alias("key"))
    heads = rows.groupBy("key").agg(F.min("class_id").alias("head"), F.max("class_id").alias("last")).where("head < last")
    members = saved(rows.join(heads, "key").select("head", "class_id", "n_shingles").distinct(), "members")
    above = members.groupBy(F.col("class_id").alias("head")).agg(F.min("head").alias("family"))
    return members.join(above, "head").select("family", F.col("class_id").alias("doc_id"), "n_shingles").distinct()


def _with_sets(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Members with the sketch and the full set of their document. Texts of other documents are skipped."""
    field = bit_field(members, F.col("doc_id"))
    sets = texts.mapInArrow(lambda batches: _set_rows(batches, field), "doc_id long, sketch binary, codes binary")
    return members.join(sets, "doc_id")


def _links(families: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that connect the members of each family as all their links would.

    A family is read once, and once more for each block that its members apart from the head fill.
    """
    blocks = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    sizes = saved(families.groupBy("family").agg(blocks, F.min("doc_id").alias("head")), "sizes")
    block = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block")
    placed = families.join(sizes, "family").select("family", "doc_id", "n_shingles", "blocks", block)
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    heads = sizes.where("blocks > 1").select("family", F.col("head").alias("doc_id"), every)
    first = placed.select("family", "doc_id", "block").union(heads).distinct().withColumn("guest", F.lit(False))
    found = saved(
        _with_sets(first, texts).groupBy("family", "block").applyInArrow(block_links, "family long, a long, b long"), "found"
    )
    links = found.where("b is not null").select("a", "b")

    alone = found.where("b is null").select("family", F.col("a").alias("doc_id"))
    apart = saved(placed.where("blocks > 1").join(alone, ["family", "doc_id"], "left_semi"), "apart")
    parts = apart.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part")
    guests = apart.join(parts, "family").select("family", "doc_id", every, part, F.lit(True).alias("guest"))
    each = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    members = placed.join(parts, "family").select("family", "doc_id", "block", each, F.lit(False).alias("guest"))
    rest = _with_sets(saved(guests.union(members), "rest"), texts).groupBy("family", "block", "part")
    more = rest.applyInArrow(block_links, "family long, a long, b long")
    return links.union(more.where("b is not null and a != b").select("a", "b"))
