"""A sparse matrix of documents and their words, in shards of compressed rows.

One dictionary for the whole corpus gives every word a term, a number of 64 bits
that follows from the word itself. So each task can cut its documents into shards
and encode them without waiting for the others, and matrices of several runs fit
together. Inside a shard, entries point to the shard's own list of terms, which
takes less room.

Two different words get the same term once in 2**64 pairs. The dictionary then
lists both, and counts per document stay right, since a shard tells its words
apart by their letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackyard.llm.storage import saved

#: A shard ends with the document that brings it to so many words.
SHARD_WORDS = 4_000_000


class Numbers(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


class _Shard:
    def __init__(self) -> None:
        self.numbers, self.n_words = Numbers(), 0
        self.rows: list[pa.Array] = []
        self.columns: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []

    def add(self, text: bytes) -> None:
        words = text.split()
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words))
        columns, counts = np.unique(numbers, return_counts=True)
        self.columns.append(columns)
        self.counts.append(counts.astype(np.int32))
        self.n_words += len(words)

    def batch(self, shard: int) -> pa.RecordBatch:
        words = list(self.numbers)
        lists = {
            "rows": pa.concat_arrays(self.rows),
            "starts": pa.array(np.cumsum([0, *map(len, self.columns)]), pa.int32()),
            "counts": pa.array(np.concatenate(self.counts)),
            "columns": pa.array(np.concatenate(self.columns)),
            "terms": pa.array(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)),
            "words": pa.array(words, pa.binary()).cast(pa.string()),
        }
        one = {name: pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own) for name, own in lists.items()}
        return pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int64()), **one})


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, shard = TaskContext.get().partitionId() << 32, _Shard()
    for batch in batches:
        first = 0
        for place, text in enumerate(batch.column("text")):
            shard.add(text.as_py() or b"")
            if shard.n_words >= SHARD_WORDS:
                shard.rows.append(batch.column("row").slice(first, place + 1 - first))
                yield shard.batch(number)
                number, shard, first = number + 1, _Shard(), place + 1
        if first < batch.num_rows:
            shard.rows.append(batch.column("row").slice(first))
    if shard.rows:
        yield shard.batch(number)


def term_matrix(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count the words of every text: the matrix and its dictionary.

    Takes ``row`` (any type, kept as it is) and ``text``. A word is a run of
    characters other than ASCII white space, in the case it has.

    The matrix has one row per shard: ``shard``; ``rows``, the ``row`` of each of
    its texts; ``starts``, where each text's entries begin and, last, where all
    end; ``counts``, how often a text holds a word; ``columns``, the word's place
    in ``terms``. The dictionary has ``word`` and ``term``. A null or empty text
    has no entries; an empty table gives no shards and no words.
    """
    kind = texts.schema["row"].dataType.simpleString()
    read = texts.select("row", F.col("text").cast("binary").alias("text"))
    columns = f"shard long, rows array<{kind}>, starts array<int>, counts array<int>, columns array<int>, terms array<long>"
    shards = saved(read.mapInArrow(_shards, f"{columns}, words array<string>"), "shards")
    words = shards.select(F.inline(F.arrays_zip("words", "terms")).alias("word", "term"))
    return shards.drop("words"), saved(words.distinct(), "dictionary")


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, starts, counts in zip(*map(batch.column, ("rows", "starts", "counts")), strict=True):
            places = starts.values.to_numpy()
            totals = np.concatenate([[0], np.cumsum(counts.values.to_numpy(), dtype=np.int64)])[places]
            yield pa.RecordBatch.from_arrays(
                [rows.values, pa.array(np.diff(totals)), pa.array(np.diff(places).astype(np.int64))],
                names=["row", "n_words", "n_distinct"],
            )


def row_sums(matrix: DataFrame) -> DataFrame:
    """Words and different words of every text of a matrix: ``row``, ``n_words`` and ``n_distinct``."""
    kind = matrix.schema["rows"].dataType.elementType.simpleString()
    return matrix.select("rows", "starts", "counts").mapInArrow(_sums, f"row {kind}, n_words long, n_distinct long")
