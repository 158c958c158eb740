"""Licence scan: identifier tags and notice phrases in whole texts.

An Aho-Corasick automaton finds all phrases in one pass over the words of a
text. Where it finds an identifier tag, the licence expression behind the tag is
read by a shunting-yard parser, which also tells whether the expression can be
met with a given set of accepted licences.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackyard.llm.words import encoded

#: Phrases that every scan reports, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: More notices. Their labels add to the base ones.
NOTICE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG_PHRASE = "spdx license identifier"
#: Families of licences that allow reuse with at most a notice.
PERMISSIVE = frozenset({"apache", "mit", "bsd", "isc", "bsl", "cc0", "cc-by", "public-domain", "unlicense", "zlib", "0bsd"})

_EXPRESSION = re.compile(r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+:() \t-]+)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_PRIORITY = {"OR": 1, "AND": 2, "WITH": 3}
#: A-Z become small, other ASCII characters than digits and letters become spaces.
_WORD_BYTES = bytes(
    code if code >= 0x80 or chr(code).isdigit() or chr(code).islower() else code + 32 if chr(code).isupper() else 32
    for code in range(256)
)


def postfix(expression: str) -> list[str] | None:
    """Licence expression in postfix order, or None if it is not well formed.

    Text after a complete expression, such as a closing comment, is left out.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand_next, depth = True, 0
    for token in _TOKEN.findall(expression):
        word = token.upper()
        if token == "(":
            if not operand_next:
                break
            waiting.append(token)
            depth += 1
        elif token == ")":
            if operand_next or not depth:
                break
            while waiting[-1] != "(":
                output.append(waiting.pop())
            waiting.pop()
            depth -= 1
        elif word in _PRIORITY:
            if operand_next:
                return None
            while waiting and waiting[-1] != "(" and _PRIORITY[waiting[-1]] >= _PRIORITY[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif not re.search(r"[A-Za-z0-9]", token) or not operand_next:
            break
        else:
            output.append(token)
            operand_next = False
    if operand_next or depth:
        return None
    return output + waiting[::-1]


def family(identifier: str) -> str:
    """Label of a licence identifier: its name in small letters without version and suffix."""
    name = identifier.lower()
    if name.startswith("cc-by"):
        return "cc-by"
    return re.sub(r"-?v?[0-9][0-9.]*(?:\+|-only|-or-later|-clause.*)?$", "", name) or name


def can_meet(expression: list[str], accepted: Callable[[str], bool]) -> bool:
    """Whether a postfix expression can be met: or needs one side, and needs both.

    An exception after ``with`` only widens what its licence allows.
    """
    values: list[bool] = []
    for token in expression:
        if token in _PRIORITY:
            right, left = values.pop(), values.pop()
            values.append(left or right if token == "OR" else left and right if token == "AND" else left)
        else:
            values.append(accepted(token))
    return values[0]


def licence_ids(expression: list[str]) -> list[str]:
    """Licence identifiers of a postfix expression, without exceptions."""
    names: list[list[str]] = []
    for token in expression:
        if token == "WITH":
            names.pop()
        elif token in _PRIORITY:
            right = names.pop()
            names[-1] = names[-1] + right
        else:
            names.append([token])
    return names[0]


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    """Built once per Python worker."""
    automaton = ahocorasick.Automaton()
    for phrase in (*BASE_PHRASES, *NOTICE_PHRASES, TAG_PHRASE):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(text: str | None) -> dict:
    """Places and labels of licences in one text.

    ``places`` holds (first word, phrase) of every phrase, ``expressions`` the
    well-formed expressions behind identifier tags.
    """
    words = encoded(text).translate(_WORD_BYTES).split()
    line = " " + b" ".join(words).decode("utf-8", "surrogatepass") + " "
    places, counted, word = [], 0, 0
    for end, phrase in _automaton().iter(line):
        start = end - len(phrase) - 1
        word += line.count(" ", counted, start) if start > counted else -line.count(" ", start, counted)
        counted = start
        places.append((word, phrase))
    expressions = []
    if any(phrase == TAG_PHRASE for _, phrase in places):
        parsed = ((match[1].strip(), postfix(match[1])) for match in _EXPRESSION.finditer(text or ""))
        expressions = [(said, order) for said, order in parsed if order]
    return {"n_words": len(words), "places": places, "expressions": expressions}


def _scan_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            found = scan(text.as_py())
            base = [(word, BASE_PHRASES[phrase]) for word, phrase in found["places"] if phrase in BASE_PHRASES]
            labels = {label for _, label in base}
            labels |= {NOTICE_PHRASES[phrase] for _, phrase in found["places"] if phrase in NOTICE_PHRASES}
            labels |= {family(name) for _, order in found["expressions"] for name in licence_ids(order)}
            tagged = [can_meet(order, lambda name: family(name) in PERMISSIVE) for _, order in found["expressions"]]
            rows.append(
                {
                    "doc_id": doc_id,
                    "n_words": found["n_words"],
                    "n_base": len(base),
                    "first_word": min((word for word, _ in base), default=None),
                    "last_word": max((word for word, _ in base), default=None),
                    "base_labels": ",".join(sorted({label for _, label in base})),
                    "labels": ",".join(sorted(labels)),
                    "score": 1.0 if found["expressions"] else 1 - 0.5 ** len(found["places"]),
                    "expressions": [said for said, _ in found["expressions"]],
                    "permissive": all(tagged) if tagged else bool(labels) and labels <= PERMISSIVE,
                }
            )
        yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)


_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("n_base", pa.int64()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("base_labels", pa.string()),
        ("labels", pa.string()),
        ("score", pa.float64()),
        ("expressions", pa.list_(pa.string())),
        ("permissive", pa.bool_()),
    ]
)


def licence_scan(documents: DataFrame) -> DataFrame:
    """Licences of every document.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns
    per input row ``doc_id``, ``n_words``, ``n_base`` (places of base phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, else
    null), ``base_labels``, ``labels``, ``score`` (0: no sign of a licence, 1:
    an identifier tag), ``expressions`` and ``permissive`` (whether what was
    found can be met with permissive licences alone; false if none was found).

    A null or empty text has no words. Repeated rows and rows without an id give
    a row each; an empty table gives an empty one.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(
        _scan_rows,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double, expressions array<string>, permissive boolean",
    )
