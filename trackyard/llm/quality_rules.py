"""Quality rules as a ledger of bits, judged later by versioned policies.

Every text is measured once. Each rule that it fails sets one bit of
``failed_rules``. A policy is a name, a version and the rules that count, so a
new policy or an ablation reads the stored ledger and never the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackyard.llm.words import codes_of, encoded, window_codes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8
WHITE_SPACE = b" \t\n\x0b\x0c\r"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SMALL_LETTERS = CAPITALS.lower()
#: English words of abuse. Two or more in a text set the ``abusive`` bit.
ABUSE = ("idiot", "moron", "stupid", "loser", "scum", "trash", "clown", "pathetic", "worthless", "disgusting")

#: Rules in bit order: name, and the condition under which a text fails.
#: Append new rules at the end, so stored ledgers keep their meaning.
RULES = (
    ("too_few_words", "n_words < 20"),
    ("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words and n_symbols >= 5"),
    ("shouting", "n_capitals > n_small_letters and n_capitals >= 40"),
    ("repeated_lines", "2 * n_dup_lines > n_lines and n_lines >= 6"),
    ("odd_word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    ("abusive", "n_abuse >= 2"),
)
MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_small_letters",
    "n_abuse",
)


@dataclass(frozen=True)
class Policy:
    """Which rules reject a document. The version is raised with every change."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [name for name, _ in RULES]
        return sum(1 << names.index(rule) for rule in self.rules)

    def keeps(self, failed_rules: Column | str = "failed_rules") -> Column:
        """Whether a ledger row passes every rule of this policy."""
        column = F.col(failed_rules) if isinstance(failed_rules, str) else failed_rules
        return column.bitwiseAND(F.lit(self.mask)) == 0


#: The rules that every policy should hold.
BASE = Policy("base", 1, ("too_few_words", "repeated_windows"))
#: For general training text: form only, not tone.
WELL_FORMED = Policy("well_formed", 1, tuple(name for name, _ in RULES if name != "abusive"))
#: The same without abusive texts.
CIVIL = Policy("civil", 1, tuple(name for name, _ in RULES))


def repeated_words(words: list[bytes], size: int = REPEAT_WINDOW_WORDS) -> int:
    """Words that lie in a ``size``-word window found at least twice in the text."""
    windows = window_codes(codes_of(words), size)
    order = np.sort(windows)
    repeated = order[1:][order[1:] == order[:-1]]
    if not len(repeated):
        return 0
    starts = np.isin(windows, repeated).astype(np.int64)
    return int(np.count_nonzero(np.convolve(starts, np.ones(size, np.int64))))


_ABUSE = re.compile(rb"\b(?:" + b"|".join(word.encode() for word in ABUSE) + rb")\b")
_ABUSE_STEMS = tuple(word.encode() for word in ABUSE)


def _measures(text: str | None) -> tuple[int, ...]:
    data = encoded(text)
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    white = sum(data.count(character) for character in WHITE_SPACE)
    small = data.lower()
    return (
        len(words),
        len(text or "") - white,
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(data) - len(data.translate(None, CAPITALS)),
        len(data) - len(data.translate(None, SMALL_LETTERS)),
        len(_ABUSE.findall(small)) if any(stem in small for stem in _ABUSE_STEMS) else 0,
    )


def _measure_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.array([_measures(text.as_py()) for text in batch.column("text")], np.int64).reshape(-1, len(MEASURES))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(rows[:, place]) for place in range(len(MEASURES)))],
            names=["doc_id", *MEASURES],
        )


def rule_ledger(documents: DataFrame) -> DataFrame:
    """One ledger row per document: ``doc_id``, the measures and ``failed_rules``.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. A null,
    empty or blank text has no words and fails ``too_few_words``. Repeated rows
    and rows without an id give a row each; an empty table gives an empty one.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    measured = texts.mapInArrow(_measure_rows, "doc_id long, " + ", ".join(f"{name} long" for name in MEASURES))
    bits = [F.when(F.expr(condition), F.lit(1 << place).cast("long")).otherwise(F.lit(0).cast("long")) for place, (_, condition) in enumerate(RULES)]
    return measured.withColumn("failed_rules", reduce(lambda a, b: a.bitwiseOR(b), bits))


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy costs: ``rule``, ``n_failed``, ``n_only`` and ``n_kept_without``.

    ``n_failed`` counts documents that fail the rule, ``n_only`` those that it
    alone rejects, ``n_kept_without`` those that the policy would keep without
    it. Documents with equal bits are counted together first, so the rest works
    on a few rows however large the ledger is.
    """
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy.mask)).alias("failed")).agg(F.count("*").alias("n"))
    names = [name for name, _ in RULES]
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).cast("long").alias("bit")) for rule in policy.rules])
    each = patterns.select("failed", "n", F.explode(rules).alias("r")).select("failed", "n", "r.rule", "r.bit")

    def count(condition: str) -> Column:
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("n"))), F.lit(0)).cast("long")

    return each.groupBy("rule").agg(
        count("failed & bit != 0").alias("n_failed"),
        count("failed = bit").alias("n_only"),
        count("failed & ~bit = 0").alias("n_kept_without"),
    )
