"""Language of texts, also of texts that mix languages.

Byte sequences of labelled texts give every language a score per word. The
script of a word narrows the languages that it can be in. Viterbi's algorithm
then labels the words of a text so that the sum of scores, less a penalty for
every change of language, is highest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model learns from, about, over all languages.
LEARN_ROWS = 40_000
#: Lengths of the byte sequences that count, and the numbers that they hash to.
SEQUENCE_BYTES = (3, 5)
BUCKETS = 1 << 16
#: What a change of language must gain. Scores are natural logarithms.
SWITCH_PENALTY = 40.0
#: Least share of a language's words in a script for the script to admit it.
SCRIPT_SHARE = 0.01
UNKNOWN = "und"

#: First and last code point of the scripts that are told apart.
SCRIPTS = {
    "latin": (0x0041, 0x024F),
    "greek": (0x0370, 0x03FF),
    "cyrillic": (0x0400, 0x052F),
    "armenian": (0x0530, 0x058F),
    "hebrew": (0x0590, 0x05FF),
    "arabic": (0x0600, 0x077F),
    "devanagari": (0x0900, 0x097F),
    "bengali": (0x0980, 0x09FF),
    "tamil": (0x0B80, 0x0BFF),
    "thai": (0x0E00, 0x0E7F),
    "georgian": (0x10A0, 0x10FF),
    "kana": (0x3040, 0x30FF),
    "han": (0x4E00, 0x9FFF),
    "hangul": (0xAC00, 0xD7A3),
}

_LETTER = re.compile(r"[^\W\d_]")
#: ASCII characters other than letters part words.
_LETTER_BYTES = bytes(code if code >= 0x80 or chr(code).isalpha() else 32 for code in range(256))


def _script_table() -> np.ndarray:
    """Script number by the first two bytes of a character: 0 for other characters."""
    table = np.zeros(1 << 16, np.uint8)
    for number, (first, last) in enumerate(SCRIPTS.values(), 1):
        for point in range(max(first, 0x80), last + 1):
            lead = chr(point).encode("utf-8")
            table[lead[0] << 8 | lead[1]] = number
    for letter in (*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)):
        table[letter << 8 : (letter + 1) << 8] = 1
    return table


_SCRIPT_OF = _script_table()


def features(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the byte sequences of a text, where each word starts among them, and each word's script."""
    words = text.lower().encode("utf-8", "surrogatepass").translate(_LETTER_BYTES).split()
    if not words:
        return np.empty((0, len(SEQUENCE_BYTES)), np.int64), np.empty(0, np.int64), np.empty(0, np.uint8)
    data = np.frombuffer(b" " + b" ".join(words) + b" " * max(SEQUENCE_BYTES), np.uint8).astype(np.uint64)
    count = len(data) - max(SEQUENCE_BYTES)
    starts = np.flatnonzero(data[:count] == 32)
    buckets = np.empty((count, len(SEQUENCE_BYTES)), np.int64)
    for column, length in enumerate(SEQUENCE_BYTES):
        code = data[:count].copy()
        for place in range(1, length):
            code = code << np.uint64(8) | data[place : place + count]
        buckets[:, column] = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
    scripts = np.maximum.reduceat(_SCRIPT_OF[(data[:count] << np.uint64(8) | data[1 : count + 1]).astype(np.int64)], starts)
    return buckets, starts, scripts


@dataclass(frozen=True)
class Model:
    """Scores by sequence length, bucket and language, and the languages that each script admits."""

    languages: tuple[str, ...]
    scores: np.ndarray
    admitted: np.ndarray

    def word_scores(self, text: str) -> np.ndarray:
        """Score of every word in every language."""
        buckets, starts, scripts = features(text)
        if not len(starts):
            return np.empty((0, len(self.languages)), np.float32)
        each = sum(self.scores[column][buckets[:, column]] for column in range(len(SEQUENCE_BYTES)))
        return np.add.reduceat(each, starts, axis=0) - np.float32(SWITCH_PENALTY) * ~self.admitted[scripts]


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Language number of every word on the path with the highest score.

    If no stretch of words gains half a penalty in another language, the path
    is the language with the highest total, and no search is needed.
    """
    count = len(scores)
    winner = int(scores.sum(axis=0).argmax())
    gains = np.zeros((count + 1, scores.shape[1]))
    np.cumsum(scores - scores[:, winner : winner + 1], axis=0, out=gains[1:])
    if (gains - np.minimum.accumulate(gains, axis=0)).max() <= penalty / 2:
        return np.full(count, winner)
    best, back = scores[0].astype(float).tolist(), []
    numbers = range(scores.shape[1])
    for row in scores[1:].tolist():
        top = max(numbers, key=best.__getitem__)
        moved = best[top] - penalty
        back.append([number if best[number] >= moved else top for number in numbers])
        best = [max(best[number], moved) + row[number] for number in numbers]
    path = [max(numbers, key=best.__getitem__)]
    for previous in reversed(back):
        path.append(previous[path[-1]])
    return np.array(path[::-1])


def _learn_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of buckets, and of word scripts behind them, by language."""
    wide = BUCKETS * len(SEQUENCE_BYTES)
    for batch in batches:
        totals: dict[str, np.ndarray] = {}
        for lang, value in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            buckets, _, scripts = features(value.as_py())
            counts = totals.setdefault(lang, np.zeros(wide + len(SCRIPTS) + 1, np.int64))
            for column in range(len(SEQUENCE_BYTES)):
                np.add.at(counts, buckets[:, column] + column * BUCKETS, 1)
            np.add.at(counts, scripts.astype(np.int64) + wide, 1)
        for lang, counts in totals.items():
            held = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(held), pa.string()), pa.array(held), pa.array(counts[held])], names=["lang", "place", "n"]
            )


def learn(labelled: DataFrame, rows: int = LEARN_ROWS) -> Model:
    """Fit a model on about ``rows`` labelled documents, chosen by a hash of their ids.

    Takes ``doc_id``, ``text`` and ``lang``. Each language gets an equal part of
    the rows, or all it has. The model's size depends only on the number of
    languages. Without labelled rows it knows no language.
    """
    usable = labelled.where("lang is not null and text is not null").select(
        F.col("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")
    )
    sizes = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not sizes:
        return Model((), np.zeros((len(SEQUENCE_BYTES), BUCKETS, 0), np.float32), np.zeros((len(SCRIPTS) + 1, 0), bool))
    shares = F.create_map(*[F.lit(x) for lang, size in sizes.items() for x in (lang, min(1.0, rows / len(sizes) / size))])
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)
    counts = (
        chosen.select("lang", "text").mapInArrow(_learn_rows, "lang string, place long, n long")
        .groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = tuple(sorted(sizes))
    wide = BUCKETS * len(SEQUENCE_BYTES)
    table = np.zeros((wide + len(SCRIPTS) + 1, len(languages)))
    table[counts["place"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    grams = table[:wide].reshape(len(SEQUENCE_BYTES), BUCKETS, -1) + 0.1
    scores = np.log(grams / grams.sum(axis=1, keepdims=True))
    scripts = table[wide:]
    admitted = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    admitted |= ~admitted.any(axis=1, keepdims=True)
    return Model(languages, (scores - scores.mean(axis=2, keepdims=True)).astype(np.float32), admitted)


_FOUND = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("lang", pa.string()),
        ("score", pa.float64()),
        ("spans", pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))),
    ]
)


def label(text: str | None, model: Model) -> tuple[str, float, list[dict]]:
    """Main language of a text, its share of the words, and the stretches in one language."""
    if not text or not model.languages or not _LETTER.search(text):
        return UNKNOWN, 0.0, []
    scores = model.word_scores(text)
    if not len(scores):
        return UNKNOWN, 0.0, []
    path = best_path(scores)
    counts = np.bincount(path, minlength=len(model.languages))
    cuts = np.concatenate([[0], np.flatnonzero(path[1:] != path[:-1]) + 1, [len(path)]]).tolist()
    spans = [
        {"lang": model.languages[path[first]], "first_word": first, "n_words": last - first}
        for first, last in zip(cuts, cuts[1:], strict=False)
    ]
    return model.languages[int(counts.argmax())], float(counts.max() / len(path)), spans


def detect_languages(documents: DataFrame, model: Model) -> DataFrame:
    """Language of every document by a learned model.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns
    per input row ``doc_id``, ``lang``, ``score`` (the share of words in that
    language) and ``spans`` (the stretches of words in one language).

    A text that is null or has no letter gets ``und``, score 0 and no spans. A
    script that no labelled text used leaves all languages open. Repeated rows
    give a row each; an empty table gives an empty one.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [label(value.as_py(), model) for value in batch.column("text")]
            yield pa.RecordBatch.from_pylist(
                [
                    {"doc_id": doc_id, "lang": lang, "score": score, "spans": spans}
                    for doc_id, (lang, score, spans) in zip(batch.column("doc_id").to_pylist(), found, strict=True)
                ],
                schema=_FOUND,
            )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(
        rows, "doc_id long, lang string, score double, spans array<struct<lang: string, first_word: long, n_words: long>>"
    )
