"""Benchmark questions inside documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of five template words are hash-joined with those of the benchmark. A
document holds a question if at least three quarters of the question's windows
occur in it. Within a stretch every value of the question stands for one value of
the document, the one that most windows agree on; windows that contradict it
don't count. Questions of two to four words, and those with too many values for
any window to count, are found by their exact words.
"""

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackyard.llm.membership import bit_field, may_hold
from trackyard.llm.storage import saved
from trackyard.llm.words import codes_of, encoded, window_codes

WINDOW_WORDS = 5
#: Share of a question's windows that must be found, in hundredths.
COVER_PERCENT = 75
#: Words other than placeholders that a window needs to count.
LEAST_FIXED_WORDS = 3
UNITS = frozenset(
    "mm cm m km inch inches feet foot miles mile mg g kg grams gram kilograms pounds lb oz ml l liters litres seconds "
    "second minutes minute hours hour days day weeks week months month years year dollars dollar euros euro cents cent "
    "percent degrees degree meters metres kmh mph hz khz mhz ghz watts volts amps kb mb gb tb".split()
)
_WORD = re.compile(r"[^\s.,;:!?()\[\]{}\"“”„«»|#*$%&<>]+(?:[.,][0-9]+)*|[.!?\n]")
_NUMBER = re.compile(r"[+-]?[0-9][0-9.,/]*")
_ENDS = frozenset(".!?\n")


def template(text: str | None) -> tuple[list[str], list[str | None]]:
    """Template words of a text, and the value behind each placeholder.

    A name is a capitalised word that does not begin a sentence. A unit is a
    unit's word right behind a number.
    """
    words, values, begins = [], [], True
    for word in _WORD.findall(text or ""):
        if word in _ENDS:
            begins = True
            continue
        small = word.lower()
        if _NUMBER.fullmatch(word):
            kind = "<number>"
        elif words and words[-1] == "<number>" and small in UNITS:
            kind = "<unit>"
        elif not begins and word[0].isupper() and not word.isupper():
            kind = "<name>"
        else:
            kind = None
        words.append(kind or small)
        values.append(small if kind else None)
        begins = False
    return words, values


def template_windows(text: str | None) -> tuple[np.ndarray, np.ndarray, list[str | None]]:
    """Start and code of every window that counts, and the placeholders' values.

    A shorter text is one window of all its words.
    """
    words, values = template(text)
    size = max(1, min(WINDOW_WORDS, len(words)))
    codes = window_codes(codes_of([encoded(word) for word in words]), size) ^ np.uint64(size)
    fixed = np.concatenate([[0], np.cumsum([value is None for value in values])])
    starts = np.flatnonzero(fixed[size:] - fixed[:-size] >= min(LEAST_FIXED_WORDS, size)) if len(words) else np.empty(0, np.int64)
    return starts, codes[starts], values


def exact_windows(text: str | None, size: int) -> np.ndarray:
    """Code of every window of ``size`` words as they stand, in small letters."""
    words = [word if value is None else value for word, value in zip(*template(text), strict=True)]
    return window_codes(codes_of([encoded(word) for word in words]), size) ^ np.uint64(WINDOW_WORDS + size)


def exact_size(text: str | None) -> int:
    """Size of the exact windows by which a question is found; 0 if its template is enough."""
    starts, _, values = template_windows(text)
    if len(values) < WINDOW_WORDS:
        return len(values) if len(values) > 1 else 0
    return 0 if len(starts) else WINDOW_WORDS


_KIND = "{id} long, code long, place long, slots array<string>, exact int"


def _window_rows(
    batches: Iterator[pa.RecordBatch], name: str, field: np.ndarray | None, sizes: list[int]
) -> Iterator[pa.RecordBatch]:
    """Windows of every text. Without a field the texts are questions, which choose their own exact size."""
    for batch in batches:
        ids, found_codes, places, slots, exact = [], [], [], [], []
        for own, text in zip(batch.column(name).to_pylist(), batch.column("text"), strict=True):
            for size in sizes if field is not None else filter(None, [exact_size(text.as_py())]):
                codes = exact_windows(text.as_py(), size)
                starts = np.flatnonzero(may_hold(field, codes)) if field is not None else np.arange(len(codes))
                ids += [own] * len(starts)
                found_codes.append(codes[starts].view(np.int64))
                places.append(starts)
                slots += [[]] * len(starts)
                exact += [size] * len(starts)
            starts, codes, values = template_windows(text.as_py())
            if field is not None:
                held = may_hold(field, codes)
                starts, codes = starts[held], codes[held]
            ids += [own] * len(starts)
            found_codes.append(codes.view(np.int64))
            places.append(starts)
            slots += [[value or "" for value in values[start : start + WINDOW_WORDS]] for start in starts.tolist()]
            exact += [0] * len(starts)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(np.concatenate([np.empty(0, np.int64), *found_codes])),
                pa.array(np.concatenate([np.empty(0, np.int64), *places])),
                pa.array(slots, pa.list_(pa.string())),
                pa.array(exact, pa.int32()),
            ],
            names=[name, "code", "place", "slots", "exact"],
        )


def agreeing(windows: list[dict]) -> list[dict]:
    """Windows of a stretch that agree on what each value of the question stands for."""
    votes = Counter((slot["said"], slot["meant"]) for window in windows for slot in window["slots"])
    main = {}
    for (said, meant), n in votes.items():
        main[said] = max(main.get(said, (0, False, "")), (n, said == meant, meant))
    return [window for window in windows if all(main[slot["said"]][2] == slot["meant"] for slot in window["slots"])]


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of every stretch, the question's windows that it met, that count, and that have the question's own values."""
    for batch in batches:
        met, found, same = [], [], []
        for windows in batch.column("windows").to_pylist():
            met.append([window["asked"] for window in windows])
            found.append([window["asked"] for window in agreeing(windows)])
            same.append([w["asked"] for w in windows if all(slot["said"] == slot["meant"] for slot in w["slots"])])
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in ("doc_id", "item_id", "shift")), *(pa.array(x, longs) for x in (met, found, same))],
            names=["doc_id", "item_id", "shift", "met", "found", "same"],
        )


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark questions, one row for each document and question.

    Takes ``doc_id`` (long) and ``text`` of documents, ``item_id`` (long) and
    ``text`` of the benchmark; other columns are ignored. Returns ``doc_id``,
    ``item_id``, ``cover`` (the share of the question's windows found),
    ``first_word`` and ``last_word`` (where they start, in template words from
    0) and ``changed`` (whether a value differs wherever it is found).

    Null, empty and blank texts hold and match nothing. A question of one word is
    found only in a document of one word. Repeated rows and
    repeated questions count once. Rows without an id are left out. If either
    table is empty, so is the result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    asked = saved(
        items.where("item_id is not null")
        .mapInArrow(lambda batches: _window_rows(batches, "item_id", None, []), _KIND.format(id="item_id"))
        .distinct(),
        "questions",
    )
    field = bit_field(asked, F.col("code"))
    sizes = [row["exact"] for row in asked.where("exact > 0").select("exact").distinct().collect()]
    held = texts.where("doc_id is not null").mapInArrow(
        lambda batches: _window_rows(batches, "doc_id", field, sizes), _KIND.format(id="doc_id")
    )
    met = held.alias("d").join(asked.alias("q"), "code").select(
        "doc_id",
        "item_id",
        F.col("q.place").alias("asked"),
        (F.col("d.place") - F.col("q.place")).alias("shift"),
        F.arrays_zip(F.col("q.slots").alias("said"), F.col("d.slots").alias("meant")).alias("slots"),
    )
    stretches = (
        met.groupBy("doc_id", "item_id", "shift")
        .agg(F.collect_set(F.struct("asked", "slots")).alias("windows"))
        .mapInArrow(
            _stretch_rows, "doc_id long, item_id long, shift long, met array<long>, found array<long>, same array<long>"
        )
    )

    def n_windows(name: str) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(name))))

    found = stretches.groupBy("doc_id", "item_id").agg(
        n_windows("found").alias("n_found"),
        F.min(F.array_min("found") + F.col("shift")).alias("first_word"),
        F.max(F.array_max("found") + F.col("shift")).alias("last_word"),
        (n_windows("met") > n_windows("same")).alias("changed"),
    )
    asked_sizes = asked.groupBy("item_id").agg(F.count_distinct("place").alias("n_asked"))
    return (
        found.join(asked_sizes, "item_id")
        .where(100 * F.col("n_found") >= COVER_PERCENT * F.col("n_asked"))
        .select("doc_id", "item_id", (F.col("n_found") / F.col("n_asked")).alias("cover"), "first_word", "last_word", "changed")
    )
