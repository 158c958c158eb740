"""Spelling variants: words that differ from a more frequent one by a single letter.

The letters of a word, each with its number among equal ones, are a set: "added"
has a1, d1, d2, d3 and e1. One letter more or less changes the set by one, another
letter by two. So near words are sets at Hamming distance two at most. All
possible members are dealt to a few groups. Two near words then agree on all
groups but two, and a signature for each choice of two groups to leave out meets
every near word in an equality join, without comparing all pairs.

Where one letter differs, the letters before it or those behind it are the same.
A signature therefore also holds the first or last letters, which parts words
that are mere anagrams. The edit distance decides in the end.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackyard.llm.storage import saved

LEAST_LETTERS = 5
LEAST_USES = 3
#: A form is used so many times as often as its variant.
FORM_FACTOR = 2
#: One in so many different words of a document loses a letter.
SLIP_EVERY = 97
#: Groups of set members. Two are left out of each signature.
GROUPS = 4
#: Letters by frequency, which deals the common ones to different groups.
COMMON_FIRST = "etaoinsrhldcumfpgwybvkxjqz"
#: If the shorter of two near words has so many letters: how many first or how many last ones agree.
ENDS = ((12, 6, 6), (9, 4, 5), (6, 3, 3), (LEAST_LETTERS, 2, 3))
#: Words counted together; a chunk ends with the document that reaches the number.
CHUNK_WORDS = 1_000_000
#: Words remembered per Python worker before its counts are handed on.
REMEMBERED_WORDS = 600_000

# In Latin-1 every letter of a run is one byte. A-Z become small, and all but letters become spaces.
_LETTERS = bytes(code + 32 if 65 <= code <= 90 else code if 97 <= code <= 122 or code >= 0xC0 else 32 for code in range(256))
# How one more byte changes the difference of two check sums.
_NEXT = np.array([zlib.crc32(bytes([code]), 0xFFFFFFFF) ^ 0xFFFFFFFF for code in range(256)], np.uint32)
#: Check sums of longer words (in bytes) are worked out one by one.
_LONG = 64
_MASK = (1 << 64) - 1


class _Known(dict):
    """Numbers words in order of appearance and keeps the check sum and size of their UTF-8 bytes."""

    def __init__(self) -> None:
        super().__init__()
        self.sums, self.sizes = array("I"), array("q")

    def __missing__(self, word: bytes) -> int:
        written = word.decode("latin-1").encode()
        self.sums.append(zlib.crc32(written))
        self.sizes.append(len(written))
        number = self[word] = len(self)
        return number


def _check_sums(ids: list, owners: np.ndarray, numbers: np.ndarray, known: _Known, words: list[bytes]) -> np.ndarray:
    """CRC-32 of ``<doc_id>:<word>`` for every word of a chunk.

    It is the word's own check sum, changed by a value that depends only on the
    id and on the word's size.
    """
    before = [zlib.crc32(f"{own}:".encode()) for own in ids]
    changes = np.empty((_LONG + 1, len(ids)), np.uint32)
    changes[0] = before
    for size in range(_LONG):
        changes[size + 1] = _NEXT[changes[size] & 255] ^ (changes[size] >> 8)
    sizes = np.frombuffer(known.sizes, np.int64)[numbers]
    sums = np.frombuffer(known.sums, np.uint32)[numbers] ^ changes[np.minimum(sizes, _LONG), owners]
    for place in np.flatnonzero(sizes > _LONG).tolist():
        sums[place] = zlib.crc32(words[numbers[place]].decode("latin-1").encode(), before[owners[place]])
    return sums


class _Counts:
    """Uses of every word, with the letters that some lose."""

    def __init__(self) -> None:
        self.known, self.totals, self.slips = _Known(), np.zeros(0, np.int64), Counter()
        self.ids, self.numbers, self.n_words = [], [], 0

    def add(self, own: int | None, text: str) -> None:
        words = text.encode("latin-1", "replace").translate(_LETTERS).split()
        self.ids.append(own)
        self.numbers.append(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)))
        self.n_words += len(words)

    def settle(self) -> None:
        """Count the words of the documents added since the last time."""
        if not self.n_words:
            return
        words, numbers = list(self.known), np.concatenate(self.numbers)
        owners = np.repeat(np.arange(len(self.ids)), [len(own) for own in self.numbers])
        sums = _check_sums(self.ids, owners, numbers, self.known, words)
        slips = sums % SLIP_EVERY == 0
        for number, check in zip(numbers[slips].tolist(), sums[slips].tolist(), strict=True):
            word, letter = words[number], check % len(words[number])
            self.slips[word[:letter] + word[letter + 1 :]] += 1
        totals = np.bincount(numbers[~slips], minlength=len(words))
        totals[: len(self.totals)] += self.totals
        self.totals, self.ids, self.numbers, self.n_words = totals, [], [], 0

    def batch(self) -> pa.RecordBatch:
        self.settle()
        found = [*zip(self.known, self.totals.tolist(), strict=True), *self.slips.items()]
        found = [(word.decode("latin-1"), n) for word, n in found if n and len(word) >= LEAST_LETTERS]
        return pa.RecordBatch.from_arrays(
            [pa.array([word for word, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], names=["word", "n"]
        )


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = _Counts()
    for batch in batches:
        for own, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            counts.add(own, text.as_py() or "")
            if counts.n_words >= CHUNK_WORDS:
                counts.settle()
                if len(counts.known) >= REMEMBERED_WORDS:
                    yield counts.batch()
                    counts = _Counts()
    yield counts.batch()


def _group(letter: str, number: int) -> int:
    rank = COMMON_FIRST.find(letter)
    return ((rank if rank >= 0 else ord(letter)) + number) % GROUPS


def letter_groups(word: str) -> list[int]:
    """One code per group for the members that a word's letters have in it, in any order."""
    groups, numbers = [0] * GROUPS, {}
    for letter in word:
        number = numbers[letter] = numbers.get(letter, 0) + 1
        group = _group(letter, number)
        groups[group] = (groups[group] + xxhash.xxh3_64_intdigest(f"{letter}{number}")) & _MASK
    return groups


def word_ends(word: str) -> set[tuple[int, str, str]]:
    """First and last letters of a word, for near words that are shorter or not."""
    found = set()
    for shorter in {len(word), max(len(word) - 1, LEAST_LETTERS)}:
        least, first, last = next(ends for ends in ENDS if shorter >= ends[0])
        found |= {(least, "first", word[:first]), (least, "last", word[-last:])}
    return found


def signatures(word: str) -> list[int]:
    """Signatures of a word of five letters or more. Any two near words share one."""
    groups = letter_groups(word)
    total = sum(groups)
    kept = [(total - groups[a] - groups[b], 4 * a + b) for a, b in combinations(range(GROUPS), 2)]
    ends = [xxhash.xxh3_64_intdigest("\t".join(map(str, end))) for end in word_ends(word)]
    return [((rest * 0x9E3779B97F4A7C15 + end + choice) & _MASK) - 2**63 for rest, choice in kept for end in ends]


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [signatures(word) for word in batch.column("word").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], names=["word", "n", "found"])


def near_words(words: DataFrame) -> DataFrame:
    """Near words of every word that has any: ``word`` and ``near``, an array of ``-n`` and ``word``.

    Takes different words with their ``n``. The arrays are short: a word of k
    letters has at most 90 * (2k + 1) + k near ones.
    """
    signed = saved(words.mapInArrow(_signature_rows, "word string, n long, found array<long>"), "signatures")
    rows = signed.select("word", "n", F.explode("found").alias("signature"))
    left, right = rows.toDF("a", "n_a", "signature"), rows.toDF("b", "n_b", "signature")
    pairs = left.join(right, "signature").where((F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1))

    def one(word: str, near: str, n: str) -> Column:
        return F.struct(F.col(word).alias("word"), F.struct((-F.col(n)).alias("order"), F.col(near).alias("word")).alias("near"))

    both = pairs.select(F.inline(F.array(one("a", "b", "n_b"), one("b", "a", "n_a"))))
    return both.groupBy("word").agg(F.collect_set("near").alias("near"))


def roots(forms: DataFrame) -> DataFrame:
    """Last form of every word that has one: ``word`` and ``root``.

    Takes ``word`` and ``form``. Each round doubles the steps taken. A form is
    twice as frequent as its variant, so a few rounds reach every end.
    """
    found = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = saved(found.join(further, "root", "left"), "further")
        if joined.where("further is not null").isEmpty():
            return found
        found = joined.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Every word in use, with the more frequent word that it is a variant of.

    Takes ``doc_id`` and ``text``; other columns are ignored. Words are runs of
    the letters A-Z, a-z and U+00C0 to U+00FF, A-Z in small. To have misspelt
    words to find in edited texts, one in ``SLIP_EVERY`` different words of a
    document loses a letter, which one depends on the id and the word.

    Returns words of five letters or more that are used three times or more:
    ``word``; ``form``, the most frequent near word (of equal ones the first in
    code-point order) if it is used twice as often, else null; ``root``, the last
    form in the chain, or the word itself; their uses ``n`` and ``form_n``; and
    ``n_near``, the number of near words. Near words differ by one letter added,
    left out or replaced.

    A null or empty text has no words. Repeated rows count each time, and a null
    id is written None. A table without words gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counted = texts.mapInArrow(_word_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = saved(counted.where(F.col("n") >= LEAST_USES), "words")
    best = F.array_min("near")
    near = near_words(words).select("word", F.size("near").cast("long").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.order") >= FORM_FACTOR * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"),
        F.when(is_form, -F.col("best.order")).alias("form_n"),
    )
    judged = saved(judged, "forms")
    ends = roots(judged.where("form is not null"))
    return judged.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
