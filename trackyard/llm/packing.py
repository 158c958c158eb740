"""Packing of pieces into as few training sequences as possible.

Pieces are dealt to groups, and each group is packed best-fit decreasing in a
task of its own. Dual feasible functions give a lower bound on the sequences
that a group needs. A group that meets its bound is done: its packing is
optimal. The others give the pieces of their emptiest sequences away; these are
dealt anew to fewer groups and packed again, until a single group was enough or
nothing is gained.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackyard.llm.storage import saved

#: Tokens of one group, on average: at most some 100,000 pieces in practice.
GROUP_TOKENS = 32_000_000


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Fewest sequences that any packing needs, by two families of dual feasible functions.

    The first rounds long pieces up and leaves short ones out, for every limit
    between short and long. The second rounds lengths down to multiples of a
    k-th of the capacity, except lengths that are exact shares of it.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    n_up_to, tokens_up_to = np.cumsum(counts), np.cumsum(counts * sizes)
    short = np.arange(0, capacity // 2 + 1)
    long_pieces = n_up_to[-1] - n_up_to[capacity - short]
    middle = tokens_up_to[capacity - short] - np.where(short > 0, tokens_up_to[short - 1], 0)
    best = int(np.max(-(-(long_pieces * capacity + middle) // capacity)))
    for k in range(1, 30):
        scaled = (k + 1) * sizes
        # In units of 1 / (k * capacity), so that all sums are exact.
        value = np.where(scaled % capacity == 0, k * sizes, scaled // capacity * capacity)
        best = max(best, -(-int((counts * value).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece.

    The longest piece goes first, each into the fullest sequence that still
    has room. One bit per free length finds that sequence without a search.
    """
    numbers, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, opened
            opened += 1
        numbers[piece], offsets[piece] = number, capacity - room
        left = room - length
        if left:
            if not by_room[left]:
                rooms |= 1 << left
            by_room[left].append(number)
    return numbers, offsets


def _pack_group(table: pa.Table, capacity: int, attempt: int) -> pa.Table:
    lengths = table.column("length").to_numpy().astype(np.int64)
    numbers, offsets = best_fit_decreasing(lengths, capacity)
    filled = np.bincount(numbers, weights=lengths).astype(np.int64)
    gap = len(filled) - lower_bound(lengths, capacity)
    emptiest = np.argsort(filled, kind="stable")
    given = np.zeros(len(filled), bool)
    if gap > 0:
        room = np.cumsum(capacity - filled[emptiest])
        given[emptiest[: int(np.searchsorted(room, gap * capacity)) + 1]] = True
    group = table.column("pack_group")[0].as_py()
    own = (attempt << 56) + (group << 28) + numbers
    for name, values in (("sequence_id", own), ("offset", offsets), ("given_away", given[numbers])):
        table = table.append_column(name, pa.array(values))
    return table.drop_columns(["pack_group"])


def _group_packer(capacity: int, attempt: int) -> Callable[[pa.Table], pa.Table]:
    return lambda table: _pack_group(table, capacity, attempt)


def pack(pieces: DataFrame, capacity: int = 4096, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Other columns stay as they are, but must not have the names of the two new
    ones, ``pack_group`` or ``given_away``. The pieces of a sequence follow each
    other from offset 0 without gaps. An empty table gives an empty one. Fails
    if a length is null or out of range.
    """
    columns = pieces.columns
    kind = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    checked = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(
        F.raise_error(F.lit("a piece must have between 1 and `capacity` tokens"))
    )
    waiting, done, attempt = pieces.withColumn("length", checked.cast(pieces.schema["length"].dataType)), [], 0
    tokens, n_before = waiting.agg(F.sum("length")).first()[0] or 0, None
    while True:
        groups = max(1, -(-tokens // group_tokens))
        dealt = waiting.withColumn("pack_group", F.pmod(F.xxhash64(*columns, F.lit(attempt)), F.lit(groups)))
        packed = saved(
            dealt.groupBy("pack_group").applyInArrow(
                _group_packer(capacity, attempt),
                f"{kind}, sequence_id long, offset long, given_away boolean",
            ),
            "packed",
        )
        given = packed.where("given_away")
        tokens, n_given = given.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count_distinct("sequence_id")).first()
        if groups == 1 or not n_given or n_given == n_before:
            done.append(packed)
            break
        done.append(packed.where("not given_away"))
        waiting, n_before, attempt = given.select(columns), n_given, attempt + 1
    whole = done[0]
    for part in done[1:]:
        whole = whole.unionByName(part)
    return whole.select(*columns, "sequence_id", "offset")


def filled_sequences(packed: DataFrame) -> DataFrame:
    """Token ids of every sequence from packed pieces that kept their ``ids``: ``sequence_id`` and ``ids``."""
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return parts.select("sequence_id", joined.alias("ids"))
